"""Database columns under their own names, for every table. The rows are made up for the tests."""

import pytest

from canopy.sources.jdbc import COLUMN_NAMES, TABLE_NAMES, conform_columns
from canopy.sources.tables import SCHEMAS


@pytest.mark.parametrize("name", TABLE_NAMES)
def test_every_column_is_found(spark, name):
    """A full row in columns named as in the database leaves no column null."""
    fields = SCHEMAS[name].fields
    values = ["2025-06-01 00:00:00" if f.dataType.typeName() == "timestamp" else "1" for f in fields]
    raw = spark.createDataFrame([values], ", ".join(f"`{COLUMN_NAMES[name].get(f.name, f.name)}` string" for f in fields))
    assert None not in list(conform_columns(raw, name).first())


def test_a_missing_required_column_is_an_error(spark):
    with pytest.raises(ValueError, match="leitura_id"):
        conform_columns(spark.createDataFrame([(1, "x")], "id long, tipo_alerta string"), "alerts")
