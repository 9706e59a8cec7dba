"""The per-file CSV splitter agrees with Python's csv writer on generated files."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.sources.delimited import BOM, split_records

# Made-up field text drawn from characters that stress the dialect.
field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tx’é')), max_size=8)
record = st.lists(field, min_size=1, max_size=5)


def _write(records, terminator, quote_all):
    buf = io.StringIO()
    writer = csv.writer(
        buf,
        lineterminator=terminator,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    )
    for r in records:
        writer.writerow(r)
    return buf.getvalue()


@settings(max_examples=300, deadline=None)
@given(
    records=st.lists(record, min_size=1, max_size=6),
    terminator=st.sampled_from(["\n", "\r\n", "\r"]),
    quote_all=st.booleans(),
    bom=st.booleans(),
    trailing=st.booleans(),
)
def test_split_matches_writer(records, terminator, quote_all, bom, trailing):
    text = _write(records, terminator, quote_all)
    if not trailing:
        text = text[: -len(terminator)]
    if bom:
        text = BOM + text
    # The writer quotes a record of one empty field, so no line is blank.
    expected = [[v if v != "" else None for v in r] for r in records]
    got = [fields for _, fields in split_records(text)]
    assert got == expected
