"""Split the text of one delivered CSV file into records and fields.

This is the only per-row Python in the upload path: each call handles one
file body, and Spark runs it over many files at once through ``mapInPandas``
(Arrow batches). The dialect: comma separator; a field in double quotes may
hold commas, line breaks and doubled quotes (standing for one quote); records
end in LF, CRLF or a bare CR; empty lines are skipped; a byte-order mark at
the start is dropped; an empty field is null.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# The functions of this module run in Python workers; ship them by value so
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"

_QUOTED = re.compile(r'"((?:[^"]|"")*)"')
_PLAIN = re.compile(r"[^,\r\n]*")


def split_records(text: str) -> list[tuple[str, list[str | None]]]:
    """(raw text, fields) of every non-empty line of a CSV text, in file order.

    A quoted field that never closes runs to the end of the text.
    """
    if text.startswith(BOM):
        text = text[len(BOM):]
    out: list[tuple[str, list[str | None]]] = []
    i, n = 0, len(text)
    while i < n:
        start = i
        fields: list[str | None] = []
        while True:
            if i < n and text[i] == '"':
                m = _QUOTED.match(text, i)
                if m is None:
                    value = text[i + 1:].replace('""', '"')
                    i = n
                else:
                    value = m.group(1).replace('""', '"')
                    i = m.end()
                    tail = _PLAIN.match(text, i)
                    value += tail.group(0)
                    i = tail.end()
            else:
                m = _PLAIN.match(text, i)
                value = m.group(0)
                i = m.end()
            fields.append(value if value != "" else None)
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        raw = text[start:i]
        if text.startswith("\r\n", i):
            i += 2
        elif i < n:
            i += 1
        if raw:
            out.append((raw, fields))
    return out


# Schema of the rows that ``records_of_files`` emits: record 0 is the header.
RECORD_ROWS_DDL = (
    "batch_id bigint, record_no int, raw string, fields array<string>, header array<string>"
)

ROWS_PER_FRAME = 5_000


def records_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: (batch_id, body) batches to one row per line.

    Every row carries the file's header fields, so binding by header name
    needs no join afterwards. Rows are handed on in frames of whole files, as soon
    as one has ROWS_PER_FRAME rows, so memory does not grow with the number of files.
    """
    columns = ("batch_id", "record_no", "raw", "fields", "header")
    for pdf in batches:
        rows = []
        for batch_id, body in zip(pdf["batch_id"], pdf["body"]):
            records = split_records(body or "")
            rows += [(batch_id, no, raw, values, records[0][1]) for no, (raw, values) in enumerate(records)]
            if len(rows) >= ROWS_PER_FRAME:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)
