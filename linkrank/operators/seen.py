"""Sketches of the names seen from a page, kept as what they add to those of hub pages.

Every name has a mark: 26 bits of its hash, then 5 bits that tell how many zeros the
rest of the hash starts with.  While a page sees few names, its sketch is their marks
and counts them exactly.  Beyond that, names share registers by the first bits of
their marks, and a register keeps the longest run of zeros (HyperLogLog).  A page that
links to a hub sees all that the hub saw one click before, so only registers that rise
above the hub's are kept and sent.  This loses nothing: registers only ever rise.

Hubs are numbered from 1; number 0 stands for none, and its registers are all 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK_BITS = 31
SEEN = "src string, hub int, earlier int, marks array<int>, registers binary"
REACH = "src string, reach double, earlier int, marks array<int>, registers binary"


def name_mark(name: str) -> Column:
    hashed = F.xxhash64(name)
    zeros = F.lit(39) - F.length(F.bin(F.shiftrightunsigned(hashed, 26)))
    return (hashed.bitwiseAND((1 << 26) - 1) * 32 + F.least(zeros, F.lit(31))).cast("int")


class Seen:
    """The names seen from one page."""

    def __init__(self, lg_k: int):
        self.lg_k = lg_k
        self.marks = np.empty(0, np.int32)
        self.registers = None

    def add(self, marks: np.ndarray) -> None:
        if self.registers is None:
            self.marks = np.union1d(self.marks, marks)
            if 4 * len(self.marks) >= 1 << self.lg_k:
                self.use_registers()
        else:
            np.maximum.at(self.registers, marks >> (MARK_BITS - self.lg_k), (marks & 31).astype(np.uint8))

    def use_registers(self) -> None:
        if self.registers is None:
            self.registers = np.zeros(1 << self.lg_k, np.uint8)
            self.add(self.marks)

    def add_registers(self, registers: np.ndarray) -> None:
        self.use_registers()
        np.maximum(self.registers, registers, out=self.registers)

    def count(self) -> float:
        """Exact for few names, else Ertl's estimate from how many registers hold each value."""
        if self.registers is None:
            return float(len(self.marks))
        size = len(self.registers)
        held = np.bincount(self.registers, minlength=32)
        unused, doubled = held[0] / size, 2.0 ** np.arange(20)
        total = size * (unused + (unused ** (2 * doubled) * doubled).sum()) + (held[1:] * 0.5 ** np.arange(1, 32)).sum()
        return float(round(size * size / (2 * np.log(2) * total)))

    def beyond(self, hub: int, registers: np.ndarray) -> tuple[int, np.ndarray, bytes | None]:
        """``earlier, marks, registers``: this sketch as what it adds to the hub's, if that is shorter."""
        if self.registers is None:
            return 0, self.marks, None
        risen = np.flatnonzero(self.registers > registers)
        if hub and 4 * len(risen) < len(registers):
            return hub, (risen << (MARK_BITS - self.lg_k) | self.registers[risen]).astype(np.int32), None
        return 0, self.marks[:0], self.registers.tobytes()


def flat_marks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Where the marks of each row start and end, and all marks."""
    marks = batch.column("marks")
    return marks.offsets.to_numpy(), marks.values.to_numpy()


def add_up(lg_k: int, before: np.ndarray, now: np.ndarray, last: bool) -> Callable:
    """Unite rows of ``SEEN``, sorted by page, to one row of ``REACH`` a page.

    ``before`` and ``now`` hold the registers of the hubs that ``earlier`` and ``hub``
    name.  After the last click only the count is kept.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, seen, nearest, done = None, None, 0, []

        def finished():
            earlier, marks, registers = (0, seen.marks[:0], None) if last else seen.beyond(nearest, now[nearest])
            return page, seen.count(), earlier, marks, registers

        for batch in batches:
            starts, marks = flat_marks(batch)
            hubs, earlier = batch.column("hub").to_numpy(), batch.column("earlier").to_numpy()
            registers = batch.column("registers")
            full = np.flatnonzero(registers.is_valid().to_numpy(zero_copy_only=False))
            runs = pc.run_end_encode(batch.column("src"))
            start = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != page:
                    if seen:
                        done.append(finished())
                    page, seen, nearest = name, Seen(lg_k), 0
                for hub in set(hubs[start:end].tolist()) - {0}:
                    seen.add_registers(now[hub])
                    nearest = min(nearest or hub, hub)
                for hub in set(earlier[start:end].tolist()) - {0}:
                    seen.add_registers(before[hub])
                for row in full[slice(*np.searchsorted(full, [start, end]))].tolist():
                    seen.add_registers(np.frombuffer(registers[row].as_buffer(), np.uint8))
                seen.add(marks[starts[start]:starts[end]])
                start = end
                if len(done) >= 2000:
                    yield reach_rows(done)
                    done = []
        if seen:
            yield reach_rows(done + [finished()])

    return pages


def reach_rows(rows: list[tuple]) -> pa.RecordBatch:
    pages, reach, earlier, marks, registers = zip(*rows)
    ends = np.cumsum([0, *map(len, marks)])
    return pa.RecordBatch.from_arrays([
        pa.array(pages, pa.string()), pa.array(reach, pa.float64()), pa.array(earlier, pa.int32()),
        pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(marks)),
        pa.array(registers, pa.binary())], names=["src", "reach", "earlier", "marks", "registers"])


def news(lg_k: int, before: np.ndarray, now: np.ndarray) -> Callable:
    """Cut from rows of ``SEEN`` what the hub ``near``, which their page links to, sees anyway.

    ``near`` stands in the column ``hub``, which is 0 afterwards.  Rows without news are dropped.
    """
    shift = MARK_BITS - lg_k
    covered = np.array([(registers <= now).all(axis=1) for registers in before])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, marks = flat_marks(batch)
            marks = marks[starts[0]:starts[-1]]
            near, earlier = batch.column("hub").to_numpy(), batch.column("earlier").to_numpy()
            row = np.repeat(np.arange(len(near)), np.diff(starts))
            registers = batch.column("registers")
            full = np.array(registers.is_valid())
            rows, found = [row], [marks]
            for at in np.flatnonzero(full & (near > 0)).tolist():
                held = np.frombuffer(registers[at].as_buffer(), np.uint8)
                risen = np.flatnonzero(held > now[near[at]])
                if 4 * len(risen) < len(held):
                    full[at] = False
                    rows.append(np.full(len(risen), at))
                    found.append((risen << shift | held[risen]).astype(np.int32))
            row, marks = np.concatenate(rows), np.concatenate(found)
            new = (marks & 31) > now[near[row], marks >> shift]
            row, marks = row[new], marks[new]
            marks = marks[np.argsort(row, kind="stable")]
            counts = np.bincount(row, minlength=len(near))
            earlier = np.where(covered[earlier, near], 0, earlier).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("src"), pa.array(np.zeros(len(near), np.int32)), pa.array(earlier),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), marks),
                pc.if_else(pa.array(full), registers, pa.scalar(None, registers.type)),
            ], names=["src", "hub", "earlier", "marks", "registers"]).filter(
                pa.array((counts > 0) | (earlier > 0) | full))

    return cut
