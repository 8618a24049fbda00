"""The token store file format, which training jobs can read without Spark.

* ``tokens-<shard>.bin``: raw token ids as little-endian unsigned integers. Concatenated in numeric
  order, the shards form a single stream of all documents.
* ``index-<part>.mph``: the key count as a 64-bit integer, the pilots of a minimal perfect hash, and one
  ``SLOT_DTYPE`` record per key. The index is partitioned by key fingerprint.
* ``keys/``: the keys as Parquet, since a perfect hash cannot enumerate them.
* ``store.json``: the fields of :class:`TokenStore`. It is written last and marks the store as complete.

A fingerprint is the XXH64 hash of the key's eight bytes. XXH64 is collision-free on such inputs, so
comparing against a slot's fingerprint is an exact membership test.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from os.path import abspath, dirname
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from reelwright.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    buckets_of,
    find_pilots,
    compute_slots,
)

# ``offset`` is a document's token offset within its shard; ``start`` is its global offset across all shards.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("length", "<i4"),
    ]
)

# Matches the seed of Spark's built-in xxhash64.
_FINGERPRINT_SEED = 42

_SIZE_DTYPE = np.dtype("<i8")

# The largest gap that is cheaper to read through than to issue another request, and the approximate
# maximum size of one request.
_MAX_GAP_BYTES = 2**16
_READ_BYTES = 2**24


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        path.replace("s3a", "s3", 1) if scheme == "s3a" else path
    )


def _open(path: str) -> pa.NativeFile:
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so failed or duplicate tasks leave no partial file at ``path``."""
    file_system, resolved_path = _resolve_filesystem(path)
    file_system.create_dir(dirname(resolved_path))
    temp_path = f"{dirname(resolved_path)}/_attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, resolved_path)


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray | int
) -> bytes:
    """Read byte ranges and concatenate them in input order. Nearby ranges are coalesced into one read."""
    ends, order = starts + sizes, np.argsort(starts)
    split_mask = (starts[order][1:] - ends[order][:-1] > _MAX_GAP_BYTES) | (
        np.diff(starts[order] // _READ_BYTES) > 0
    )
    chunks = [b""] * len(starts)
    for group in np.split(order, np.flatnonzero(split_mask) + 1):
        read_start = starts[group[0]]
        data = file.read_at(ends[group].max() - read_start, read_start)
        for i, start, end in np.stack(
            [group, starts[group] - read_start, ends[group] - read_start], axis=1
        ).tolist():
            chunks[i] = data[start:end]
    return b"".join(chunks)


def fingerprint(key: int) -> int:
    """Hash a key exactly as Spark's ``xxhash64`` hashes a ``bigint``."""
    digest = xxhash.xxh64_digest(
        key.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
    )
    return int.from_bytes(digest, "big", signed=True)


@dataclass(frozen=True)
class TokenStore:
    """A directory of token ids, each ``id_bytes`` wide, with every document terminated by ``end_id``."""

    folder: str
    id_bytes: int
    end_id: int
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the completed store in ``folder``."""
        with _open(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def mark_complete(self) -> None:
        """Write ``store.json`` to mark the store as complete."""
        with atomic_write(f"{self.folder}/store.json") as file:
            file.write(
                json.dumps(
                    {
                        key: value
                        for key, value in asdict(self).items()
                        if key != "folder"
                    }
                ).encode()
            )

    @property
    def id_type(self) -> np.dtype:
        """The dtype of the token ids in the shards."""
        return np.dtype(f"<u{self.id_bytes}")

    def shard_path(self, shard: int) -> str:
        """Return the path of a shard file."""
        return f"{self.folder}/tokens-{shard:07d}.bin"

    def _index_path(self, partition_id: int) -> str:
        return f"{self.folder}/index-{partition_id:07d}.mph"

    def write_index(self, partition_id: int, entries: np.ndarray) -> None:
        """Write an index partition from one ``SLOT_DTYPE`` record per key, given in any order."""
        fingerprints = entries["fingerprint"]
        num_keys = len(entries)
        pilots = find_pilots(fingerprints)
        slots = np.empty_like(entries)
        slots[
            compute_slots(
                fingerprints, pilots[buckets_of(fingerprints, num_keys)], num_keys
            )
        ] = entries
        with atomic_write(self._index_path(partition_id)) as file:
            for section in (np.array(num_keys, _SIZE_DTYPE), pilots, slots):
                file.write(section.tobytes())

    def look_up(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's ``SLOT_DTYPE`` record (length 0 if missing). One key takes three small reads."""
        slots = np.zeros(len(fingerprints), SLOT_DTYPE)
        partition_ids = fingerprints % self.index_parts
        for partition_id in np.unique(partition_ids):
            with _open(self._index_path(partition_id)) as file:
                if num_keys := int(
                    np.frombuffer(file.read_at(_SIZE_DTYPE.itemsize, 0), _SIZE_DTYPE)[0]
                ):
                    partition_fingerprints = fingerprints[partition_ids == partition_id]
                    offsets = _SIZE_DTYPE.itemsize + PILOT_DTYPE.itemsize * buckets_of(
                        partition_fingerprints, num_keys
                    )
                    pilots = np.frombuffer(
                        _read_ranges(file, offsets, PILOT_DTYPE.itemsize), PILOT_DTYPE
                    )
                    slots_start = (
                        _SIZE_DTYPE.itemsize
                        + PILOT_DTYPE.itemsize * bucket_count(num_keys)
                    )
                    offsets = slots_start + SLOT_DTYPE.itemsize * compute_slots(
                        partition_fingerprints, pilots, num_keys
                    )
                    slots[partition_ids == partition_id] = np.frombuffer(
                        _read_ranges(file, offsets, SLOT_DTYPE.itemsize), SLOT_DTYPE
                    )
        slots[slots["fingerprint"] != fingerprints] = 0
        return slots

    def read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids of the given documents from one shard."""
        with _open(self.shard_path(shard)) as file:
            data = _read_ranges(
                file, offsets * self.id_bytes, lengths.astype(np.int64) * self.id_bytes
            )
        return np.frombuffer(data, self.id_type)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids including ``end_id``, or None if missing. Takes four reads at any store size."""
        slot = self.look_up(np.array([fingerprint(doc_id)]))
        return (
            self.read_ids(slot["shard"][0], slot["offset"], slot["length"])
            if slot["length"][0]
            else None
        )
