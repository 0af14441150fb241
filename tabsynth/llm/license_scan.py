"""Licence statements in documents, found by conditional compression.

A block of text that repeats a licence's wording compresses much better when the
compressor already knows that wording.  Each candidate block is compressed alone
and with every template as a raw Zstandard dictionary; the templates that save
most are then held against the block word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.license_texts import WORDINGS

#: A line with one of these may belong to a licence statement.
CUES = r"(?i)licen[cs]e|copyright|redistribut|public\s+domain|free\s+software|permission|warranty"
_CUES = re.compile(CUES.removeprefix("(?i)"), re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_RESULT = "doc_id long, license string, start long, length long, saved double, differences array<string>, statement string"
_LEVEL = 19


def candidate_blocks(text: str, reach: int = 5) -> list[tuple[int, int]]:
    """Spans of lines with a cue and up to ``reach`` lines on both sides; those that meet are joined."""
    ends = list(accumulate(map(len, text.splitlines(keepends=True)), initial=0))
    spans: list[tuple[int, int]] = []
    for line in sorted({bisect_right(ends, cue.start()) - 1 for cue in _CUES.finditer(text)}):
        begin, end = ends[max(0, line - reach)], ends[min(len(ends) - 1, line + reach + 1)]
        if spans and begin <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((begin, end))
    return spans


class Templates:
    """Compressors and words of each wording."""

    def __init__(self, wordings: dict[str, tuple[str, ...]]):
        settings = {"level": _LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(**settings)
        self.known = []
        self.longest = max(len(_WORD.findall(text)) for texts in wordings.values() for text in texts)
        for name, texts in wordings.items():
            for text in texts:
                words = [m[0].lower() for m in _WORD.finditer(text)]
                known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=_LEVEL)
                self.known.append((name, words, zstandard.ZstdCompressor(dict_data=known, **settings)))

    def ranked(self, words: list[str]) -> list[tuple[float, str, list[str]]]:
        """Share of the words' compressed size that each template saves, largest first."""
        block = " ".join(words).encode()
        alone = len(self.plain.compress(block))
        return sorted(((1 - len(c.compress(block)) / alone, name, words) for name, words, c in self.known), key=lambda x: (-x[0], x[1], -len(x[2])))


def differences(template: list[str], words: list[str]) -> list[str]:
    """Words that the template has and the text lacks (``-``), or that stand between its words (``+``)."""
    steps = SequenceMatcher(None, template, words, autojunk=False).get_opcodes()
    same = [k for k, step in enumerate(steps) if step[0] == "equal"]
    out: list[str] = []
    for k, (_, a, b, c, d) in enumerate(steps):
        if k in same:
            continue
        out += [f"-{w}" for w in template[a:b]]
        if same and same[0] < k < same[-1]:
            out += [f"+{w}" for w in words[c:d]]
    return out


def _identify(tokens: list[tuple[str, int, int]], templates: Templates, finalists: int, allowed: float) -> list[tuple[str, int, int, float, list[str]]]:
    """Licences whose wording stands in a window of words.

    Words that a wording has used up are not used for another, so a window may name several licences.
    """
    found = []
    while tokens:
        words = [t[0] for t in tokens]
        rivals = []
        for saved, name, template in templates.ranked(words)[:finalists]:
            differ = differences(template, words)
            if len(differ) <= allowed * len(template):
                rivals.append((len(differ) / len(template), -len(template), -saved, name, template, differ))
        if not rivals:
            break
        _, _, saved, name, template, differ = min(rivals)
        used = [m for m in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks() if m.size]
        first, last = used[0].b, used[-1].b + used[-1].size
        found.append((name, tokens[first][1], tokens[last - 1][2], -saved, differ))
        tokens = tokens[:first] + tokens[last:]
    return found


def identify(block: str, templates: Templates, finalists: int, allowed: float) -> list[tuple[str, int, int, float, list[str]]]:
    """Licences whose wording stands in ``block``: name, begin, end, share saved and differences.

    A long block is read in windows of four times the longest wording, each half
    over the one before, so that a statement fills a good part of some window whole.
    """
    tokens = [(m[0].lower(), *m.span()) for m in _WORD.finditer(block)]
    step, done = 2 * templates.longest, 0
    found = []
    for begin in range(0, max(1, len(tokens) - step), step):
        window = [t for t in tokens[begin : begin + 2 * step] if t[1] >= done]
        if not window or not _CUES.search(" ".join(t[0] for t in window)):
            continue
        last = begin + 2 * step >= len(tokens)
        new = [f for f in _identify(window, templates, finalists, allowed) if last or f[1] < tokens[begin + step][1]]
        found += new
        done = max([done, *(f[2] for f in new)])
    return found


def scan_licenses(docs: DataFrame, wordings: dict[str, tuple[str, ...]] | None = None, finalists: int = 8, allowed: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that the documents state, one row per statement.

    Returns ``doc_id``, ``license``, ``start`` and ``length`` in characters,
    ``saved`` (share of the block's compressed size that the wording saves),
    ``differences`` and ``statement``.  A wording is confirmed if at most the
    share ``allowed`` of its words differ; of the ``finalists`` that save most, the
    one with the smallest share of differing words wins, then the longest.  A
    statement is found wherever it stands, in lines of any length.  Null and empty
    texts state nothing.  Repeated rows are reported each.
    """
    wordings = wordings or WORDINGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(wordings)
        kinds = [("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("saved", pa.float64()), ("differences", pa.list_(pa.string())), ("statement", pa.string())]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for begin, end in candidate_blocks(text):
                    for name, low, high, saved, differ in identify(text[begin:end], templates, finalists, allowed):
                        low, high = begin + low, begin + high
                        rows.append(dict(zip([k for k, _ in kinds], (doc_id, name, low, high - low, saved, differ, text[low:high]))))
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    likely = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike(CUES))
    return likely.mapInArrow(run, _RESULT)
