"""Fill-in-the-middle training texts: a document is cut in two places and its middle moved to the end.

Cuts fall between whole units: characters, words or lines.  Each byte of the UTF-8 text gets
a class (inside a character, inside a word, first of a word, ...), and a wavelet matrix over
the classes tells how often a class occurs before any byte.  A unit begins at a byte of certain
classes, so the sum of their ranks counts the units begun; bisection on that count finds
the byte where a given unit begins, however long the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of bytes: later bytes of a character, then first bytes by what their character begins.
INSIDE, BLANK, IN_WORD, WORD_START, LINE_START = range(5)
#: The classes at which a unit begins.
UNITS = {
    "character": (BLANK, IN_WORD, WORD_START, LINE_START),
    "word": (WORD_START,),
    "line": (LINE_START,),
}
CLASS_BITS = 3


def byte_classes(data: np.ndarray, unit: str = "character") -> np.ndarray:
    """The class of every byte; line starts hide word starts only where lines are the unit."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    after_blank = np.concatenate([[True], blank[:-1]])
    classes = np.where(blank, BLANK, np.where(after_blank, WORD_START, IN_WORD)).astype(np.uint8)
    if unit == "line":
        classes[np.concatenate([[True], data[:-1] == 10])] = LINE_START
    classes[(data & 0xC0) == 0x80] = INSIDE
    return classes


class WaveletMatrix:
    """Ranks of small numbers: one row of bits a level, each level sorted by the bits above."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = []
        for bit in reversed(range(CLASS_BITS)):
            ones = (values >> bit & 1).astype(bool)
            words = np.zeros((self.size >> 6) + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, self.size - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        start = 0
        for bit, words, before, zeros in self.levels:
            ones = [int(before[at >> 6]) + (int(words[at >> 6]) & ((1 << (at & 63)) - 1)).bit_count() for at in (start, end)]
            start, end = (zeros + ones[0], zeros + ones[1]) if value >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start

    def units(self, starts: tuple[int, ...], end: int) -> int:
        """How many units begin before position ``end``."""
        return sum(self.rank(value, end) for value in starts)

    def unit_start(self, starts: tuple[int, ...], unit: int) -> int:
        """Where unit number ``unit`` (from 0) begins; the end if there are no more."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            if self.units(starts, middle + 1) > unit:
                high = middle
            else:
                low = middle + 1
        return low


def fill_in_middle(text: str, key: str, unit: str = "character", plain_percent: int = 10, spm_percent: int = 20) -> dict:
    """The training text of one document; ``key`` decides its form and where it is cut."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, form, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    data = text.encode("utf-8", "surrogatepass")
    starts = UNITS[unit]
    matrix = WaveletMatrix(byte_classes(np.frombuffer(data, np.uint8), unit)) if data else None
    count = matrix.units(starts, len(data)) if matrix else 0
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or form % 100 >= 100 - plain_percent:
        return {"units": count, "form": "plain", "prefix_units": None, "middle_units": None, "output": text}
    low, high = sorted((first % (count + 1), second % (count + 1)))
    # The first unit takes what stands before it along, so that nothing is cut off.
    cuts = [matrix.unit_start(starts, cut) if cut else 0 for cut in (low, high)]
    prefix, middle, suffix = (
        part.decode("utf-8", "surrogatepass") for part in (data[: cuts[0]], data[cuts[0] : cuts[1]], data[cuts[1] :])
    )
    if order % 100 < spm_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return {"units": count, "form": form, "prefix_units": low, "middle_units": high - low, "output": output}


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a training text."""
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1"))
        .otherwise(output)
    )


def with_middles_last(docs: DataFrame, unit: str = "character", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One training text per document: ``doc_id``, ``units``, ``form``, ``prefix_units``, ``middle_units``, ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``:
    the text unchanged, for ``plain_percent`` of the documents, for empty texts and for
    texts that hold one of the marks.  ``seed`` and id alone decide, so equal rows get
    equal results.  A null text counts as empty, a null id as an empty one.  Other
    columns are ignored.
    """
    columns = {"units": "long", "form": "string", "prefix_units": "long", "middle_units": "long", "output": "string"}
    arrow = {"long": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few texts at a time, since a training text is as long as its document.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                keys = (f"{seed}:{'' if i is None else i}" for i in part["doc_id"].to_pylist())
                made = [
                    fill_in_middle(text.as_py() or "", key, unit, plain_percent, spm_percent)
                    for text, key in zip(part["text"], keys, strict=True)
                ]
                arrays = [pa.array([m[name] for m in made], arrow[kind]) for name, kind in columns.items()]
                yield pa.record_batch([part["doc_id"], *arrays], ["doc_id", *columns])

    schema = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), **columns}
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(map(" ".join, schema.items())))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every text of the ``documents`` table is cut, with digests of its training text and of the text rebuilt from it."""
    made = with_middles_last(read_table(spark, root, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
