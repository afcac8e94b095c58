"""Assign contiguous indices to the polynomial terms observed in the data.

The full expansion is cubic in the number of levels, but nearly all terms are zero in every row.
Training uses only the rest, so the feature count scales with the observed level combinations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crashlens.models import polynomial
from crashlens.models.encoding import FeatureEncoding
from crashlens.operators.joins import create_lookup_table

# The columns that a term multiplies, such as ("hour", "hour", "month").
Shape = tuple[str, ...]


class TermLayout:
    """Index of the observed ``terms`` whose shapes pass ``shape_filter``, in slot order.

    A term is represented by the ascending positions of its inputs in the encoding. Cells with the
    same levels have the same terms, so only distinct level combinations are collected to the
    driver. Like the fitted model, they scale with the levels rather than the row count.

    Within each of these ``combinations``, a term equals one of the ``monomials`` of the numeric
    columns. ``occurrences`` stores this as three index arrays: combination, term and monomial.
    """

    def __init__(
        self,
        cells: DataFrame,
        encoding: FeatureEncoding,
        degree: int,
        shape_filter: Callable[[Shape], bool],
    ):
        self._positions = {
            f"_position_{index}": encoding.input_position(column)
            for index, column in enumerate(encoding.columns)
        }
        combos = (
            cells.withColumns(self._positions)
            .select(*self._positions)
            .distinct()
            .toArrow()
        )
        positions = dict(
            zip(encoding.columns, (column.to_numpy() for column in combos.columns))
        )
        shapes = list(
            filter(shape_filter, polynomial.iter_products(encoding.columns, degree))
        )

        slots = np.empty((len(combos), len(shapes)), np.int64)
        for shape_id, shape in enumerate(shapes):
            factors = [positions[column].astype(np.int64) for column in shape]
            is_present = np.min(factors, axis=0) >= 0
            slots[:, shape_id] = np.where(
                is_present, polynomial.get_term_slot(factors, degree), -1
            )
        combo_ids, shape_ids = np.nonzero(slots >= 0)
        _, first_seen, term_ids = np.unique(
            slots[slots >= 0], return_index=True, return_inverse=True
        )
        self.terms = [
            tuple(int(positions[column][combo_id]) for column in shapes[shape_id])
            for combo_id, shape_id in zip(combo_ids[first_seen], shape_ids[first_seen])
        ]

        numeric_parts = [
            tuple(c for c in shape if c not in encoding.levels) for shape in shapes
        ]
        self.monomials = [(), *polynomial.iter_products(encoding.numeric, degree)]
        monomial_ids = np.array(
            [self.monomials.index(n) for n in numeric_parts], np.int16
        )[shape_ids]
        self.combinations = len(combos)
        self.occurrences = (combo_ids, term_ids, monomial_ids)
        offsets = np.searchsorted(combo_ids, np.arange(len(combos) + 1)).astype(
            np.int32
        )
        self._by_levels = combos.append_column(
            "_indices", pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32))
        ).append_column("_monomials", pa.ListArray.from_arrays(offsets, monomial_ids))

    def number_combinations(self, cells: DataFrame) -> DataFrame:
        """Add a zero-based ``combination`` id to the cells that the layout was built from."""
        combo_ids = pa.array(np.arange(self.combinations, dtype=np.int32))
        table = self._by_levels.select(list(self._positions)).append_column(
            "combination", combo_ids
        )
        return (
            cells.withColumns(self._positions)
            .join(create_lookup_table(cells.sparkSession, table), list(self._positions))
            .select(*cells.columns, "combination")
        )

    def expand(self, cells: DataFrame) -> DataFrame:
        """Add ``terms``, a sparse MLlib vector, to the cells that the layout was built from."""
        products = (" * ".join(["1D", *(f"`{c}`" for c in m)]) for m in self.monomials)
        values = F.transform("_monomials", lambda index: F.col("_products")[index])
        return (
            cells.withColumns(
                self._positions | {"_products": F.array(*map(F.expr, products))}
            )
            .join(
                create_lookup_table(cells.sparkSession, self._by_levels),
                list(self._positions),
            )
            .select(*cells.columns, _sparse(len(self.terms), F.col("_indices"), values))
        )


def _sparse(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector in the JVM via JSON, since Spark cannot cast a struct to a vector."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[
        0
    ].alias("terms")
