"""Parse XML records inside Spark tasks, each record once."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def parse_xml(records: DataFrame, fields: Callable[[ET.Element], dict[str, str | None]], names: tuple[str, ...], xml: str = "xml") -> DataFrame:
    """Add the string columns ``names`` that ``fields`` reads from each record's root element, and ``problem``.

    ``problem`` says why a record is not well-formed XML; its other new columns
    are NULL, as they are for a NULL record. Text or a second element after the
    root makes a record malformed.
    """
    given, added = records.columns, [*names, "problem"]
    place = given.index(xml)

    def read(text: str | None) -> dict[str, str | None]:
        if text is None:
            return {"problem": "missing"}
        try:
            root = ET.fromstring(text)
        except (ET.ParseError, ValueError) as error:
            return {"problem": str(error)}
        return fields(root)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [read(text.as_py()) for text in batch.column(place)]
            columns = [pa.array([row.get(name) for row in rows], pa.string()) for name in added]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*given, *added])

    return records.mapInArrow(parse, StructType([*records.schema, *(StructField(name, StringType()) for name in added)]))


def local_name(element: ET.Element) -> str:
    """An element's name without its namespace."""
    return element.tag.rsplit("}", 1)[-1]


def whole_text(element: ET.Element | None) -> str:
    """All text of an element, that of nested elements included; '' when there is none."""
    return "" if element is None else "".join(element.itertext())
