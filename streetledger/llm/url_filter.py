"""URL allowlist and blocklist filtering using a sorted array of rule digests.

Spark compiles the rules into segment files that store each key with its 64-bit xxhash, sorted by hash.
Each executor fetches the files once and its tasks memory-map them, so millions of rules require neither
heap space nor a shuffle of the pages. Each batch of URLs is looked up by vectorised binary search, and matches
are verified against the stored key to rule out hash collisions.

A key is either a host or a host plus a path. Each host entry lists the path lengths of its rules, so a URL needs
one lookup per domain level, followed by lookups for only those path prefixes that could match a rule.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    translate,
    xxhash64,
)
from xxhash import xxh64_intdigest

from streetledger.llm.arrays import concat_ranges
from streetledger.llm.frames import unwrap_row, wrap_row
from streetledger.llm.texts import map_texts
from streetledger.sources.files import Folder
from streetledger.sources.scratch import scratch_path, workspace

ALLOW, BLOCK = "allow", "block"

# Target size of a segment file. Each task builds one segment.
SEGMENT_BYTES = 64 * 2**20

_ENTRY_BYTES = 32
_SPARK_HASH_SEED = 42
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def probe_segment(
    segment: pa.RecordBatch, keys: pa.Array, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in a segment and their row indices in it, excluding hash collisions."""
    stored_digests = segment["digest"].to_numpy()
    starts = np.searchsorted(stored_digests, digests)
    counts = np.searchsorted(stored_digests, digests, "right") - starts
    key_indices = np.repeat(np.arange(len(keys)), counts)
    row_indices = concat_ranges(starts, counts)
    is_match = pc.equal(
        segment["key"].take(row_indices), keys.take(key_indices)
    ).to_numpy(zero_copy_only=False)
    return key_indices[is_match], row_indices[is_match]


@dataclass
class RuleIndex:
    """Compiled rule index, valid only in the Spark application that built it. Empty segments have no file."""

    files: dict[int, str]
    n_segments: int
    longest_key: int

    @cached_property
    def _segments(self) -> dict[int, pa.RecordBatch]:
        memory_maps = {
            segment_id: pa.memory_map(SparkFiles.get(name))
            for segment_id, name in self.files.items()
        }
        return {
            segment_id: pa.ipc.open_stream(source).read_next_batch()
            for segment_id, source in memory_maps.items()
        }

    def _look_up(self, keys: Sequence[bytes], column: str) -> list[tuple[int, object]]:
        """Return ``(key index, value)`` for each key whose entry has a non-empty value in ``column``."""
        hashes = np.fromiter(
            map(xxh64_intdigest, keys, repeat(_SPARK_HASH_SEED)), np.uint64, len(keys)
        )
        digests, probe_keys, matches = (
            hashes.view(np.int64),
            pa.array(keys, pa.binary()),
            [],
        )
        for segment_id, segment in self._segments.items():
            key_indices = np.flatnonzero(digests % self.n_segments == segment_id)
            hit_indices, row_indices = probe_segment(
                segment, probe_keys.take(key_indices), digests[key_indices]
            )
            matches += zip(
                key_indices[hit_indices].tolist(),
                segment[column].take(row_indices).to_pylist(),
            )
        return [(key_index, value) for key_index, value in matches if value]

    def _domains(self, host: bytes) -> list[bytes]:
        """Return the host and its parent domains, truncating the host based on the maximum key length."""
        labels = host[-self.longest_key - 1 :].split(b".")
        return [b".".join(labels[level:]) for level in range(len(labels))]

    def decide(self, host_paths: list[bytes]) -> list[tuple[str, str] | None]:
        """Return the longest matching rule and its verdict for each host-plus-path, or None if no rule matches."""
        hosts = [host_path.partition(b"/")[0] for host_path in host_paths]
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        candidates = []
        for key_index, lengths in sorted(
            self._look_up([domain for _, domain in domains], "path_lengths")
        ):
            row, domain = domains[key_index]
            path = host_paths[row][len(hosts[row]) :]
            candidates += [
                (row, domain + path[:length])
                for length in lengths
                if length <= len(path)
            ]
        best_matches: list[tuple[str, str] | None] = [None] * len(host_paths)
        for key_index, verdict in sorted(
            self._look_up([key for _, key in candidates], "verdict")
        ):
            row, rule = candidates[key_index][0], candidates[key_index][1].decode(
                errors="replace"
            )
            if best_matches[row] is None or len(rule) > len(best_matches[row][0]):
                best_matches[row] = rule, verdict
        return best_matches


def _entries(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    valid_rules = rules.filter(
        host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)") & verdict.isin(ALLOW, BLOCK)
    )
    rule_entries = valid_rules.select(concat(host, path).alias("key"), verdict)
    host_entries = valid_rules.select(
        host.alias("key"), octet_length(path).alias("path_length")
    )
    by_key = rule_entries.unionByName(host_entries, allowMissingColumns=True).groupBy(
        "key"
    )
    entries = by_key.agg(
        F.max("verdict").alias("verdict"),
        collect_set("path_length").alias("path_lengths"),
    )
    return entries.withColumns(
        {"digest": xxhash64("key"), "key": col("key").cast("binary")}
    )


def _serialise_segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the segment id and Arrow IPC bytes of a partition's sorted entries. Empty partitions yield nothing."""
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        segment = pa.Table.from_batches(non_empty_batches).drop_columns("file")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, segment.schema) as writer:
            writer.write_batch(
                pa.record_batch(
                    [column.combine_chunks() for column in segment.columns],
                    segment.schema,
                )
            )
        yield pa.record_batch(
            {
                "file": non_empty_batches[0]["file"][:1],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def compile_rules(rules: DataFrame) -> RuleIndex:
    """Build an index from a table of ``host``, ``path`` and ``verdict``, and distribute it to the executors.

    A null path is treated as empty and matches every URL on its host. If a rule is both allowed and blocked,
    block takes precedence. Invalid rules are ignored: those with no host, a non-empty path that doesn't start
    with ``/``, or a verdict other than ``allow`` or ``block``.
    """
    spark = rules.sparkSession
    folder = Folder(spark, scratch_path(spark))
    with workspace() as materialize:
        entries = materialize(_entries(rules))
        total_bytes, max_key_length = entries.agg(
            F.sum(F.length("key") + _ENTRY_BYTES), F.max(F.length("key"))
        ).first()
        n_segments = (total_bytes or 0) // SEGMENT_BYTES + 1
        with_segment_id = entries.withColumn(
            "file", pmod("digest", lit(n_segments)).cast("int")
        )
        partitioned = with_segment_id.repartitionById(
            n_segments, "file"
        ).sortWithinPartitions("digest")
        serialised = partitioned.mapInArrow(
            _serialise_segment, "file int, content binary"
        )
        # The text writer preserves raw bytes on any file system. Its newline comes after the end-of-stream marker.
        writer = serialised.select(
            "file", col("content").cast("string")
        ).write.partitionBy("file")
        writer.text(f"{folder.path}/segments", compression="none")
    files = {}
    for segment_id in range(n_segments):
        for name in folder.names_in(f"segments/file={segment_id}"):
            if name.startswith("part-"):
                files[segment_id] = name
                spark.sparkContext.addFile(
                    f"{folder.path}/segments/file={segment_id}/{name}"
                )
    return RuleIndex(files, n_segments, max_key_length or 0)


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule`` and its ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    applies, with ties broken by the longer host. If no rule matches, as with a null URL or one without
    ``://``, the rule is null and the verdict is ``default``. Rows are evaluated independently and none are
    dropped. Existing columns with these four names are overwritten.
    """
    parsed = pages.select(
        wrap_row(),
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    decision = map_texts(
        index.decide, concat("host", "path"), "struct<rule: string, verdict: string>"
    )
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("decision.rule"),
        "verdict": coalesce("decision.verdict", lit(default)),
    }
    return unwrap_row(parsed.withColumn("decision", decision), output_columns)
