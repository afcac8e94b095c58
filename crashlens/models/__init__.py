"""Feature encoding and injury models, fitted on aggregates and scored with column expressions."""
