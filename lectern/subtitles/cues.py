"""Parse subtitle lines into timed cues.

Timing lines and blank lines act as delimiters. A section is a delimiter plus the lines that follow
it up to the next delimiter, and a cue is a section that starts with a timing line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import empty_to_null
from lectern.operators.joins import lookup_join
from lectern.operators.sequences import with_preceding_max
from lectern.plans.lineage import materialize
from lectern.plans.sizes import materialize_with_stats

BLOCK_LINES = 4096

_TIMESTAMP_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
_DELIMITER_PATTERN = rf"\A(?:{_TIMESTAMP_PATTERN} --> {_TIMESTAMP_PATTERN}|[ \t]*)\z"
_END_TIMESTAMP_OFFSET = len("00:00:00,000 --> ")
_BLOCKS_PER_SEGMENT = 256


def parse_cues(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return one row per timing line with its position, ``start_ms``, ``end_ms`` and ``speech``.

    Lines are deduplicated, and malformed timing lines are treated as speech. The text is shuffled
    once, into blocks of ``block_lines`` lines. A typical file fits in one block and needs no
    further shuffle. Longer files are split across tasks, and the sections at block boundaries are
    shuffled again to be merged.
    """
    outside_first_block = ~F.col("line_no").between(0, block_lines - 1)
    long_files = materialize_with_stats(
        lines.filter(outside_first_block).groupBy("file_id").count()
    )
    if long_files.count == 0:
        cues = _parse_short_files(lines, block_lines)
    else:
        flagged_lines = lookup_join(lines, long_files, ["file_id"], "left")
        cues = _parse_short_files(
            flagged_lines.filter(F.col("count").isNull()), block_lines
        ).union(
            _parse_long_files(
                flagged_lines.filter(F.col("count").isNotNull()), block_lines
            )
        )
    return cues.select(
        "file_id",
        "opener.line_no",
        "opener.course_id",
        _parse_timestamp_ms(F.col("opener.line"), 0).alias("start_ms"),
        _parse_timestamp_ms(F.col("opener.line"), _END_TIMESTAMP_OFFSET).alias(
            "end_ms"
        ),
        "speech",
    )


def _parse_short_files(lines: DataFrame, block_lines: int) -> DataFrame:
    sections = _split_block_sections(lines, block_lines)
    return sections.filter(_is_cue_start()).select("file_id", "opener", "speech")


def _parse_long_files(lines: DataFrame, block_lines: int) -> DataFrame:
    is_cue_or_boundary = _is_cue_start() | F.col("at_edge")
    sections = materialize(
        _split_block_sections(lines, block_lines).filter(is_cue_or_boundary)
    )
    complete_cues = sections.filter(~F.col("at_edge")).select(
        "file_id", "opener", "speech"
    )
    return complete_cues.union(
        _merge_across_blocks(sections.filter("at_edge"), block_lines)
    )


def _split_block_sections(lines: DataFrame, block_lines: int) -> DataFrame:
    """Split each block into sections. Lines before its first delimiter have a null ``opener``."""
    distinct_lines = F.sort_array(
        F.collect_set(F.struct("line_no", "course_id", "line"))
    )
    blocks = lines.groupBy("file_id", F.floor(F.col("line_no") / block_lines))
    block = F.col("block")
    start = F.col("start")
    stop = F.col("stop")
    delimiter_indices = F.filter(
        F.sequence(F.lit(0), F.size(block) - 1),
        lambda i: block[i]["line"].rlike(_DELIMITER_PATTERN),
    )
    bounds = F.arrays_zip(
        F.array_prepend("breaks", -1), F.array_append("breaks", F.size(block))
    )
    return (
        blocks.agg(distinct_lines.alias("block"))
        .withColumn("breaks", delimiter_indices)
        .select("file_id", "block", F.inline(bounds).alias("start", "stop"))
        .filter(stop > 0)
        .select(
            "file_id",
            F.get(block, start).alias("opener"),
            block[stop - 1]["line_no"].alias("last_line"),
            F.array_join(
                F.slice(block, start + 2, stop - start - 1)["line"], " "
            ).alias("speech"),
            ((start < 0) | (stop == F.size(block))).alias("at_edge"),
        )
    )


def _merge_across_blocks(boundary_sections: DataFrame, block_lines: int) -> DataFrame:
    """Forward-fill null ``opener`` values and merge the sections that belong to the same cue."""
    segment = F.floor(F.col("last_line") / (block_lines * _BLOCKS_PER_SEGMENT))
    fragment = F.struct("last_line", empty_to_null(F.col("speech")).alias("text"))
    return (
        with_preceding_max(
            boundary_sections,
            ["file_id"],
            "last_line",
            segment,
            F.col("opener"),
            "earlier",
        )
        .withColumn("opener", F.coalesce("opener", "earlier"))
        .filter(_is_cue_start())
        .groupBy("file_id", "opener")
        .agg(
            F.array_join(F.sort_array(F.collect_list(fragment))["text"], " ").alias(
                "speech"
            )
        )
    )


def _is_cue_start() -> Column:
    return F.col("opener.line").contains("-->")


def _parse_timestamp_ms(timing_line: Column, offset: int) -> Column:
    """Convert the ``HH:MM:SS,mmm`` timestamp at character ``offset`` to milliseconds."""
    hours, minutes, seconds, millis = (
        timing_line.substr(offset + start, width).cast("long")
        for start, width in ((1, 2), (4, 2), (7, 2), (10, 3))
    )
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis
