"""Serialization and parsing of the XML error events stored in the audit log."""

import re
import traceback
from datetime import datetime
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tideline.errors import TidelineError

ROOT_TAG = "Event"

# Path of each field, relative to the root element.
FIELD_PATHS = {
    "event_time": "EventTime",
    "object_name": "ObjectName",
    "error_number": "Error/Number",
    "error_message": "Error/Message",
    "error_severity": "Error/Severity",
    "error_state": "Error/State",
    "error_line": "Error/Line",
}

# Severity and state of an error that an operator can correct.
SEVERITY, STATE = 16, 1

_FORBIDDEN_IN_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")


def render_event(error: BaseException, event_time: datetime) -> str:
    """Serialize an exception as an XML event, including the function and line that raised it."""
    frames = traceback.extract_tb(error.__traceback__)
    event = ElementTree.Element(ROOT_TAG)
    ElementTree.SubElement(event, "EventTime").text = event_time.isoformat(
        timespec="milliseconds"
    )
    ElementTree.SubElement(event, "ObjectName").text = (
        frames[-1].name if frames else None
    )
    details = ElementTree.SubElement(event, "Error")
    for tag, value in {
        "Number": (
            error.number if isinstance(error, TidelineError) else TidelineError.number
        ),
        "Message": _FORBIDDEN_IN_XML.sub("?", f"{type(error).__name__}: {error}"),
        "Severity": SEVERITY,
        "State": STATE,
        "Line": frames[-1].lineno if frames else "",
    }.items():
        ElementTree.SubElement(details, tag).text = str(value)
    return ElementTree.tostring(event, encoding="unicode")


def extract_event_fields(xml: Column) -> Column:
    """Parse ``xml`` into a struct of trimmed strings, or null if it is not a well-formed event.

    Spark's built-in parsers cannot validate this: ``from_xml`` accepts any root, trailing text and
    names in the wrong case, and ``xpath`` fails the job on a truncated document.
    """
    root_tag, field_paths = ROOT_TAG, FIELD_PATHS
    arrow_type = pa.struct([(name, pa.string()) for name in field_paths])

    def get_text(element: ElementTree.Element | None) -> str | None:
        return (
            None
            if element is None
            else "".join(element.itertext()).strip(" \t\r\n") or None
        )

    def parse_event(document: str | None) -> dict | None:
        try:
            event = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return None
        if event.tag != root_tag:
            return None
        return {name: get_text(event.find(path)) for name, path in field_paths.items()}

    @F.arrow_udf(StructType([StructField(name, StringType()) for name in field_paths]))
    def parse_events(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_event(document) for document in documents.to_pylist()], arrow_type
        )

    return parse_events(xml)
