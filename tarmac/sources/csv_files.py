"""Delivered CSV files: strict per-file parsing, header binding and validation.

Spark's own CSV reader cannot be used here: it fails or repairs a whole folder at
once, binds a schema by position, renames duplicate headers and accepts stray
quotes, whereas a delivered file must be accepted or refused on its own, with a
reason, and its columns must bind by header name. The functions on DataFrames take
tables that hold each file's bytes in one row; :mod:`tarmac.sources.csv_folder`
reads folders, whose files may be of any size.

Rules: comma separator; a field wholly in double quotes may hold commas,
line breaks and doubled quotes (one quote each); CRLF counts as LF; blank
lines are skipped and not numbered; a leading byte-order mark is dropped;
empty fields are ``''`` and nothing is trimmed. A file fails, with the first
reason that applies, when it is not UTF-8 (``encoding``), is ``empty`` (no header record), has a
``bad_quote`` (a quote anywhere else, or an unterminated quoted field), a
``field_count`` mismatch with the header, or a ``missing_header`` among the
required names.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parsing functions run in Python workers; ship this module's code with
# the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)"')
_BOM = "\ufeff"
_PLAIN = re.compile(r'[^,\n]*')

REASONS = ("encoding", "empty", "bad_quote", "field_count", "missing_header")


class CsvError(ValueError):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def split_records(text: str) -> list[list[str]]:
    """Records of one file as lists of fields; raises :class:`CsvError`.

    Raises ``bad_quote`` for a quote outside a wholly quoted field, a quoted
    field not followed by a separator or line end, or an unterminated quoted
    field. Field counts and headers are checked by the caller.
    """
    return split_plain_lines(text.removeprefix(_BOM).replace("\r\n", "\n"))


def split_plain_lines(text: str) -> list[list[str]]:
    """:func:`split_records` for text without a byte-order mark whose lines end in LF alone."""
    return list(_each_record(text))


def _each_record(text: str) -> Iterator[list[str]]:
    pos, end = 0, len(text)
    while pos < end:
        if text[pos] == "\n":
            pos += 1
            continue
        fields = []
        while True:
            if pos < end and text[pos] == '"':
                match = _QUOTED.match(text, pos)
                if match is None:
                    raise CsvError("bad_quote")
                fields.append(match.group(1).replace('""', '"'))
                pos = match.end()
                if pos < end and text[pos] not in ",\n":
                    raise CsvError("bad_quote")
            else:
                match = _PLAIN.match(text, pos)
                value = match.group(0)
                if '"' in value:
                    raise CsvError("bad_quote")
                fields.append(value)
                pos = match.end()
            if pos < end and text[pos] == ",":
                pos += 1
                continue
            pos += 1  # line end or end of text
            break
        yield fields


def _plain_text(content: bytes | None) -> str:
    """A file's text with LF as its only line end; NULL counts as no bytes."""
    return bytes(content or b"").decode("utf-8").removeprefix(_BOM).replace("\r\n", "\n")


def check_file(text: str, required=()) -> tuple[list[list[str]] | None, str | None]:
    """``(records, None)`` for a loadable file, else ``(None, reason)``."""
    try:
        records = split_records(text)
    except CsvError as err:
        return None, err.reason
    if not records:
        return None, "empty"
    width = len(records[0])
    if any(len(r) != width for r in records[1:]):
        return None, "field_count"
    header = set(records[0])
    if any(name not in header for name in required):
        return None, "missing_header"
    return records, None


def header_positions(header: list[str]) -> dict[str, int]:
    """Each header name's 0-based position; a repeated name keeps its last."""
    return {name: i for i, name in enumerate(header)}


def check_content(content: bytes | None, required=()) -> str | None:
    """The reason that :func:`check_file` gives for a file's bytes, which must be UTF-8.

    No more than one record is held besides the text.
    """
    try:
        records = _each_record(_plain_text(content))
        header = next(records, None)
        if header is None:
            return "empty"
        uneven = False
        for record in records:
            uneven |= len(record) != len(header)
    except UnicodeDecodeError:
        return "encoding"
    except CsvError as err:
        return err.reason
    if uneven:
        return "field_count"
    return None if set(required) <= set(header) else "missing_header"


def refusal_reason(content: str, required=()) -> Column:
    """Why a file with these bytes must not be loaded; NULL if it may be."""
    required = tuple(required)

    @F.pandas_udf("string")
    def reason(contents: pd.Series) -> pd.Series:
        return pd.Series([check_content(c, required) for c in contents], dtype=object)

    return reason(content)


# --- bound records ----------------------------------------------------------

#: Records that a task hands over at once.
RECORDS_AT_ONCE = 10_000


def _bind_batches(columns):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                if check_content(content, columns) is not None:
                    continue
                records = _each_record(_plain_text(content))
                positions = header_positions(next(records))
                picks, first = [positions[c] for c in columns], 1
                while rows := [[record[pick] for pick in picks] for record in islice(records, RECORDS_AT_ONCE)]:
                    out = pd.DataFrame(rows, columns=list(columns))
                    out.insert(0, "file_name", name)
                    out.insert(1, "record_no", range(first, first + len(rows)))
                    first += len(rows)
                    yield out
    return run


def bound_records(files: DataFrame, columns) -> DataFrame:
    """Data records of loadable files with ``columns`` taken by header name.

    The last of a repeated header wins and unknown columns are ignored.
    Files that fail validation give no rows.
    """
    columns = tuple(columns)
    schema = "file_name string, record_no bigint, " + ", ".join(f"`{c}` string" for c in columns)
    return files.mapInPandas(_bind_batches(columns), schema)
