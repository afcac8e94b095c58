"""Builders for small test corpora. All text, including toxic and low-quality text, is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlens.runtime import create_literal_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Two synthetic languages: code -> (function words, syllables used to build all other words).
_LANGUAGES = {
    "aa": ("the of and to in".split(), "ba ke lo mi nu ra se ti vo wy".split()),
    "bb": ("der und zu mit für".split(), "sch ög pf äu ung ich eit ßa zw ül".split()),
}

# Column names the operators use internally, included to test for name collisions.
_CLASHING_NAMES = (
    "score predicted label size draw key copies repetition document row_key node component count "
    "words seed first_word stays row shingle n_words kept target weight _salt a.b"
).split()


def generate_text(n_words, seed, lang="aa"):
    """Generate random text in one language. Texts from different seeds share no passages."""
    rng, (stopwords, syllables) = random.Random(seed), _LANGUAGES[lang]
    return " ".join(
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


def replace_words(text, positions, replacement="changed{}"):
    """Return ``text`` with the words at ``positions`` replaced."""
    words = text.split()
    for position in positions:
        words[position] = replacement.format(position)
    return " ".join(words)


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def make_edge_case_documents():
    """Return document rows with nulls, duplicates, unusual characters, and empty and long text."""
    return [
        (900, None, "aa", "web"),
        (901, "", None, "web"),
        (902, " \t\r\n\v\f ", "aa", None),
        (903, "123 ... 456", "aa", ""),
        (904, "ÉTÉ été x y\u0085 🛵 İ \x00 ▁ İSTANBUL\n", None, None),
        (905, "one", "bb", "🛵"),
        (906, generate_text(30_000, "long"), "aa", "web"),
        (907, "x" * 20_000, "aa", "web"),
        (908, generate_text(40, "twice"), "aa", "web"),
        (908, generate_text(40, "twice"), "aa", "web"),
        (908, generate_text(40, "same id"), "aa", "web"),
        (None, generate_text(40, "no id"), "aa", "web"),
        (None, None, None, None),
    ]


def table(spark, table_name, rows):
    return create_literal_df(spark, rows, SCHEMAS[table_name]).coalesce(3)


def documents(spark, texts=(), rows=()):
    """Build a documents DataFrame from ``texts`` (IDs 0, 1, ...) followed by complete ``rows``.

    Extra columns are added whose names collide with the operators' internal columns.
    """
    text_rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1)) for name in _CLASHING_NAMES
    }
    return table(spark, "documents", [*text_rows, *rows]).withColumns(extra_columns)


def write_tables(folder, **rows):
    """Write all corpus tables; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
