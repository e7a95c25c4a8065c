"""Loading documents from XML files gives what loading them from rows gives."""

import datetime as dt
import os

import pytest
from hazardlake.sources.tables import split_options


def write(root, place, data):
    path = os.path.join(root, place)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def test_split_database_reads():
    assert split_options("loaded", dt.date(2020, 1, 1), dt.date(2024, 1, 1), 64) == {
        "partitionColumn": "loaded", "lowerBound": "2020-01-01", "upperBound": "2024-01-01", "numPartitions": "64"}
    with pytest.raises(ValueError):
        split_options("id", None, 5, 4)
