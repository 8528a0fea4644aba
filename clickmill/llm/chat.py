"""Format conversations as training text with a loss mask, using vectorized byte operations.

Each turn has five segments: three fixed markers, the role and the text. For each slice of
conversations, output offsets are computed from the segment lengths, and the five columns are then
scattered into one preallocated Arrow buffer. This avoids per-turn string concatenation.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    from_bytes,
    map_slices,
    concat_ranges,
    to_bytes,
    to_lists,
)
from clickmill.llm.frames import join_lookup_table, sanitize_text
from clickmill.sources.scratch import materialize, materialized

_AUDIT_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT,
    loss_sha256 STRING, formatted_chars BIGINT"""
_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as ``start``, role, ``body``, text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<``
    of any marker, as in ``<\/turn>``. Escaping is reversible and prevents marker injection.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.start, self.body, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError("Markers must be three different names in angle brackets")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in ``text``."""
        marker_pattern = "|".join(
            rf"\Q{marker[1:]}\E" for marker in (self.start, self.body, self.end)
        )
        return F.regexp_replace(text, rf"\\|<(?={marker_pattern})", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.start)
            for turn in formatted.split(f"{self.end}\n")[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.body))) for turn in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
    part_bytes: int = 1 << 23,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted conversations.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` and ``end`` byte
    offsets of each text from a trained role. A conversation is one row unless its turn count or
    turn numbers exceed ``part_turns``, or its size exceeds ``part_bytes``. It is then split at turn
    boundaries into rows that sort by ``part``, so no conversation has to fit in a single task.

    A null role or text is treated as empty. Turns with a null number come last, in a separate part.
    Ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a
    null id form one conversation. Other columns are ignored.
    """
    df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    df = df.withColumns(
        {
            "block": F.expr(f"turn DIV {part_turns}"),
            "bytes": F.octet_length("role") + F.octet_length("text") + 1,
        }
    )
    turn_window = Window.partitionBy("conv_id", "block", "run").orderBy(
        "turn", "role", "text"
    )
    preceding_bytes = F.sum("bytes").over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    turn = F.struct(
        "before",
        template.escape(F.col("role")).alias("role"),
        template.escape(F.col("text")).alias("text"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    piece_index = F.expr(f"before DIV {part_bytes} AS piece")
    parts = (
        _split_oversized_blocks(df, part_turns)
        .withColumn("before", F.zeroifnull(preceding_bytes))
        .groupBy("conv_id", "unnumbered", "block", "run", piece_index)
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum("bytes").alias("bytes"),
        )
        .selectExpr(
            "conv_id", "struct(unnumbered, block, run, piece) AS part", "turns", "bytes"
        )
    )
    return map_slices(
        parts,
        lambda batch: _render_conversations(batch["turns"], template),
        "text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>",
        by="bytes",
        keep=["conv_id", "part"],
    )


def _split_oversized_blocks(df: DataFrame, max_rows: int) -> DataFrame:
    """Add ``run`` to split blocks that exceed ``max_rows`` due to duplicate or null turn numbers.

    These blocks are sorted globally, with a row id tiebreaker so identical rows do not cause skew.
    """
    keyed = df.withColumn("key", F.struct("conv_id", "block"))
    oversized_keys = materialize(
        keyed.groupBy("key").count().filter(f"count > {max_rows}").select("key")
    )
    if oversized_keys.isEmpty():
        return df.selectExpr("*", "0L AS run")
    oversized_rows = join_lookup_table(keyed, oversized_keys, ["key"]).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    with materialized(oversized_rows) as oversized_rows:
        sorted_rows = oversized_rows.orderBy("key", "turn", "role", "text", "serial")
        run_expr = f"monotonically_increasing_id() DIV {max_rows} AS run"
        split_rows = materialize(sorted_rows.selectExpr(*df.columns, run_expr))
    unsplit_rows = join_lookup_table(keyed, oversized_keys, ["key"], "left_anti")
    return unsplit_rows.selectExpr(*df.columns, "0L AS run").union(split_rows)


def _render_conversations(
    conversations: pa.Array, template: ChatTemplate
) -> list[pa.Array]:
    """Render conversations into one buffer and return their texts and loss spans."""
    turn_counts = pc.list_value_length(conversations).to_numpy()
    turns = conversations.flatten()

    def repeat_marker(marker: str) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(marker.encode(), np.uint8)
        return np.tile(data, len(turns)), np.arange(len(turns) + 1) * len(data)

    segments = [
        repeat_marker(template.start),
        to_bytes(turns.field("role")),
        repeat_marker(template.body),
        to_bytes(turns.field("text")),
        repeat_marker(f"{template.end}\n"),
    ]
    lengths = np.column_stack(
        [np.diff(segment_offsets) for _, segment_offsets in segments]
    )
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape).T
    ends = offsets[1:].reshape(lengths.shape).T
    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for (data, _), start, end in zip(segments, starts, ends):
        output[concat_ranges(start, end)] = data

    row_offsets = offsets[:: len(segments)][lengths_to_offsets(turn_counts)]
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(turn_counts)), turn_counts)[is_trained]
    start = starts[3][is_trained] - row_offsets[rows]
    end = ends[3][is_trained] - row_offsets[rows]
    return [
        from_bytes(output, row_offsets),
        to_lists(rows, len(turn_counts), start=start, end=end),
    ]


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for verifying turns and loss masks.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over the newline-terminated roles and
    texts; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. Each conversation is hashed incrementally, one part at a time.
    """
    schema = arrow_schema(_AUDIT_SCHEMA)

    def audit_parts(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        n_turns = loss_chars = formatted_chars = 0
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            data = part["text"].encode()
            for span in part["loss_spans"]:
                text = template.unescape(data[span["start"] : span["end"]].decode())
                loss_chars += len(text)
                loss_hash.update(text.encode())
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            audit_parts(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(audits, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.select("conv_id", "text", "loss_spans").mapInArrow(
        audit_batches, _AUDIT_SCHEMA
    )
