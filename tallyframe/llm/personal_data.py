"""Finding e-mail addresses, IP addresses, card and phone numbers in texts.

Strict rules find the usual forms. What they find, as it stands and rewritten in
looser forms, trains a character tagger, which then adds what the rules miss, such as
a phone number without its country. The tagger reads overlapping windows, so that
every span of up to half a window lies whole in one of them; the spans of all windows
of a text are reconciled at the end. All four kinds hold a digit or an @, so windows
without either are passed over.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import save
from tallyframe.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
# At most so many windows with spans, and as many without, train the tagger.
SAMPLE = 2000
WINDOWS_DECODED = 2000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An address starts where its digits start; looking for it elsewhere takes long in long numbers.
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_HINT = re.compile("[0-9@]")
# Looser forms of what the rules find.
_REWRITES = {
    "email": [("@", " @ "), (r"\.", " . ")],
    "ip": [(r"\.", "[.]"), (r"\.", " . ")],
    "card": [("[ -]?([0-9]{4})", r"\1."), ("[ -]", "/")],
    "phone": [(r"^\+[0-9]+[ -]?", ""), (r"^\+", "00"), (r"[ ()-]+", "/")],
}

# Symbols: one for each of these, then other digits and letters, other characters, and padding.
_OWN = "@.+-()_%/:,;#=[]|\"' \n"
_DIGIT, _LOWER, _UPPER, _OTHER, _PAD = range(len(_OWN), len(_OWN) + 5)
_SYMBOLS = np.full(129, _OTHER, dtype=np.int64)
_SYMBOLS[ord("0") : ord("9") + 1] = _DIGIT
_SYMBOLS[ord("a") : ord("z") + 1] = _LOWER
_SYMBOLS[ord("A") : ord("Z") + 1] = _UPPER
_SYMBOLS[[ord(c) for c in _OWN]] = range(len(_OWN))
# Tags: . outside, a capital where a span starts, a small letter inside it.
_TAGS = ".EeIiCcPp"

Span = tuple[int, int, int]
_FOUND = "doc_id {}, spans array<struct<start bigint, kind int, end bigint>>, windows array<struct<start bigint, text string, tags string>>"


def valid(kind: str, text: str) -> bool:
    """Whether the digits of a span fit its kind."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        if not 14 <= len(digits) <= 19:
            return False
        doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
        return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    return "@" in text if kind == "email" else 10 <= len(digits) <= 15


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of all spans that the rules find, in order."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, 0, end))
        at = text.find("@", at + 1)
    for number, kind in enumerate(KINDS[1:], 1):
        found = _NUMBERS[kind].finditer(text)
        spans += [(m.start(), number, m.end()) for m in found if valid(kind, m[0])]
    return sorted(spans)


def _tags_of(length: int, spans: list[Span]) -> str:
    tags = np.full(length, ord("."), dtype=np.uint8)
    for start, kind, end in spans:
        tags[start:end] = ord(_TAGS[2 * kind + 2])
        tags[start] = ord(_TAGS[2 * kind + 1])
    return tags.tobytes().decode()


def _windows(text: str, spans: list[Span]) -> list[dict]:
    """The windows of a text that hold a digit or an @, with the tags of its spans."""
    cells = {m.start() // STRIDE for m in _HINT.finditer(text)}
    starts = sorted({max(0, cell - back) * STRIDE for cell in cells for back in (0, 1)})
    tags = _tags_of(len(text), spans) if starts else ""
    return [{"start": s, "text": text[s : s + WINDOW], "tags": tags[s : s + WINDOW]} for s in starts]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, windows = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            found = rule_spans(text) if _HINT.search(text) else []
            spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
            windows.append(_windows(text, found))
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
        window = pa.struct([("start", pa.int64()), ("text", pa.string()), ("tags", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(spans, pa.list_(span)), pa.array(windows, pa.list_(window))], ["doc_id", "spans", "windows"]
        )


def _symbols(texts: list[str]) -> np.ndarray:
    padded = "".join(t[:WINDOW].ljust(WINDOW, "\0") for t in texts)
    points = np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32).reshape(len(texts), WINDOW)
    return np.where(points == 0, _PAD, _SYMBOLS[np.minimum(points, 128)]).T


def _rewritten(text: str, tags: str, choice: int) -> tuple[str, str]:
    """The window with its spans in a looser form."""
    parts, end = [], 0
    for m in re.finditer("|".join(f"{k}{k.lower()}*" for k in "EICP"), tags):
        kind = KINDS["EICP".index(m[0][0])]
        pattern, new = _REWRITES[kind][choice % len(_REWRITES[kind])]
        loose = re.sub(pattern, new, text[m.start() : m.end()]).strip("./ ") or text[m.start() : m.end()]
        parts += [(text[end : m.start()], tags[end : m.start()]), (loose, m[0][0] + m[0][0].lower() * (len(loose) - 1))]
        end = m.end()
    parts.append((text[end:], tags[end:]))
    return "".join(p[0] for p in parts), "".join(p[1] for p in parts)


def fit_tagger(windows: list[tuple[str, str]]) -> Tagger | None:
    """A tagger for (text, tags) windows and looser forms of them; None if none has a span.

    Windows without a span by the rules may hold a looser form. Those in which a first
    fit sees one would teach the opposite, so the second fit does without them.
    """
    marked = [w for w in windows if w[1].strip(".")]
    if not marked:
        return None
    unmarked = [w for w in windows if not w[1].strip(".")]
    marked += [_rewritten(*w, choice) for w in marked for choice in range(3)]
    tagger = Tagger(_PAD + 1, len(_TAGS))
    for _ in range(2):
        rows = marked + unmarked
        tags = "".join(t[:WINDOW].ljust(WINDOW, ".") for _, t in rows)
        tags = np.array([_TAGS.index(t) for t in tags]).reshape(-1, WINDOW).T
        tagger.fit(_symbols([t for t, _ in rows]), tags)
        seen = tagged_spans(tagger, [t for t, _ in unmarked])
        unmarked = [w for w, spans in zip(unmarked, seen, strict=True) if not spans]
    return tagger


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit in a task, as numpy keeps to one core there."""
    tagger = fit_tagger([row for b in batches for row in zip(b["text"].to_pylist(), b["tags"].to_pylist(), strict=True)])
    if tagger:
        yield pa.RecordBatch.from_pydict({"weights": [pickle.dumps(tagger.weights)]})


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Valid spans that the tagger sees whole in each window."""
    found = []
    for start in range(0, len(texts), WINDOWS_DECODED):
        part = texts[start : start + WINDOWS_DECODED]
        for text, row in zip(part, tagger.decode(_symbols(part)).T, strict=True):
            spans = []
            if row.any():
                for m in re.finditer("|".join(f"{k}{k.lower()}+" for k in "EICP"), "".join(_TAGS[t] for t in row[: len(text)])):
                    kind = "EICP".index(m[0][0])
                    # A span at the end of a full window may go on behind it.
                    if (m.end() < WINDOW) and valid(KINDS[kind], text[m.start() : m.end()]):
                        spans.append((m.start(), kind, m.end()))
            found.append(spans)
    return found


def reconcile(rules: list[Span], tagged: list[Span]) -> list[Span]:
    """All rule spans, and of the tagged ones the longest that overlap no other."""
    spans = sorted(rules)
    ends = np.maximum.accumulate([s[2] for s in spans]) if spans else np.zeros(0)
    starts = np.array([s[0] for s in spans])
    free = []
    for span in set(tagged):
        before = np.searchsorted(starts, span[2])
        if before == 0 or ends[before - 1] <= span[0]:
            free.append(span)
    # Tagged spans are no longer than a window, so an overlap shows in the cells around.
    taken: dict[int, list[Span]] = {}
    for span in sorted(free, key=lambda s: (s[0] - s[2], s)):
        cells = range(span[0] // WINDOW, (span[2] - 1) // WINDOW + 1)
        if all(span[2] <= s or e <= span[0] for c in cells for s, _, e in taken.get(c, ())):
            spans.append(span)
            for c in cells:
                taken.setdefault(c, []).append(span)
    return sorted(spans)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Where personal data stands in each text.

    ``n_email`` to ``n_phone`` count what the rules find and ``base_sha256`` is the
    hash of those spans; ``spans`` also has what the tagger adds, as kind:start:end in
    characters, comma-joined. The tagger learns from at most ``sample`` different
    windows with spans and as many without, chosen by hash. A null text is empty and
    has no spans; every row, repeated ones and null ids included, gives one row.
    """
    doc_id = docs.schema["doc_id"].dataType
    found = save(docs.select("doc_id", "text").mapInArrow(_find, _FOUND.format(doc_id.simpleString())), "personal-data")
    windows = found.select(F.explode("windows").alias("w")).groupBy("w.text").agg(F.max("w.tags").alias("tags"))
    windows = save(windows, "personal-data-windows")
    marked = F.col("tags").rlike("[A-Za-z]")
    order = F.xxhash64("text"), F.col("text")
    chosen = windows.where(marked).orderBy(*order).limit(sample).union(windows.where(~marked).orderBy(*order).limit(sample))
    weights = chosen.repartition(1).sortWithinPartitions(*order).mapInArrow(_fit, "weights binary").collect()
    tagger = Tagger(_PAD + 1, len(_TAGS), pickle.loads(weights[0].weights)) if weights else None

    def add_tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = [[(s["start"], s["kind"], s["end"]) for s in spans] for spans in batch["spans"].to_pylist()]
            windows = [(i, w["start"], w["text"]) for i, row in enumerate(batch["windows"].to_pylist()) for w in row]
            tagged: list[list[Span]] = [[] for _ in rules]
            if tagger and windows:
                for (i, start, _), spans in zip(windows, tagged_spans(tagger, [w[2] for w in windows]), strict=True):
                    tagged[i] += [(start + s, kind, start + e) for s, kind, e in spans]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in rules], pa.int64()) for kind in range(len(KINDS))]
            hashes = [hashlib.sha256(_written(spans).encode()).hexdigest() for spans in rules]
            spans = [_written(reconcile(*both)) for both in zip(rules, tagged, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(hashes, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return found.mapInArrow(add_tagged, f"doc_id {doc_id.simpleString()}, {counts}, base_sha256 string, spans string")
