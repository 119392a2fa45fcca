"""Find all word pairs at edit distance 1 with a breadth-first traversal of a trie stored as an edge table.

A state ``(word_id, position, node, edits)`` records that a word's characters before ``position`` reach ``node``
with ``edits`` edits. Each join with the edge table advances the frontier by one level, and states that reach
a leaf with exactly one edit are matches.

Near the root of a single trie every character has an edge, so the frontier would explode there. However, a single
edit leaves one half of a word unchanged (Mihov and Schulz, 2004). Each half is therefore traversed from a root
keyed by the word's length and its other half. Long words are split into more than two segments, which
bounds the number of levels for any input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    inline,
    least,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)

from filmframe.operators.joins import salted_lookup
from filmframe.sources.tables import materialize_table

MAX_LEVELS = 6
STATES_PER_TASK = 100_000


def find_one_edit_pairs(
    words_df: DataFrame,
    max_levels: int = MAX_LEVELS,
    states_per_task: int = STATES_PER_TASK,
) -> DataFrame:
    """Return ``(word_id, near_id)`` once per word pair differing by one inserted, deleted or substituted code point.

    ``words_df`` must be materialized, with a unique ``word_id`` and a distinct, non-empty ``word``. There are no false
    negatives. Node IDs are 64-bit hashes, so callers that need to rule out collisions should compare the two words.

    A segment reaches a node by at most one path, so no node has more states than its root. If no root has
    more than ``states_per_task`` states, all levels run as regular joins in a single plan. Otherwise each level's
    frontier is materialized and counted, and skewed nodes are salted across several tasks.
    """
    segments_df = materialize_table(
        _build_trie_paths(words_df, max_levels), "word_stretches"
    )
    is_skewed = (
        not segments_df.groupBy("root")
        .count()
        .filter(col("count") > states_per_task)
        .isEmpty()
    )
    # Levels count down to the leaves. Shorter segments enter the frontier later, so all states finish together.
    height = F.length("letters") - col("surplus")
    state_columns = ("word_id", "letters", "surplus", "position", "node", "edits")
    initial_states_df = segments_df.withColumns(
        {"position": lit(1), "node": col("root"), "edits": lit(0)}
    )
    frontier_df = initial_states_df.filter(lit(False))
    for level in range(max_levels, 0, -1):
        states_df = frontier_df.select(*state_columns).union(
            initial_states_df.filter(height == level).select(*state_columns)
        )
        edges_df = _build_trie_edges(segments_df, level)
        if is_skewed:
            frontier_df = _advance_frontier(
                salted_lookup(
                    materialize_table(states_df, "frontier"),
                    edges_df,
                    ["node"],
                    "word_id",
                )
            )
        else:
            frontier_df = _advance_frontier(
                states_df.join(edges_df.hint("merge"), "node")
            )
    # An unconsumed character at the leaf counts as a deletion.
    n_edits = col("edits") + F.length("letters") + 1 - col("position")
    return (
        frontier_df.filter(n_edits == 1)
        .select("word_id", col("node").alias("near_id"))
        .distinct()
    )


def _build_trie_paths(words_df: DataFrame, max_levels: int) -> DataFrame:
    """Split words into segments (``letters``), each with a ``root`` for matching words ``surplus`` characters shorter."""
    surplus = col("surplus")
    length = F.length("word") - col("surplus")
    segment_width = least(ceil(length / 2), lit(max_levels))

    def split_segments(start: Column) -> Column:
        return regexp_extract_all(
            substring("word", start, length),
            format_string("(?s).{1,%d}", segment_width),
            0,
        )

    # Characters before the edit align with the matching word's; those after it are shifted right by ``surplus``.
    segments = arrays_zip(
        split_segments(lit(1)).alias("early"), split_segments(1 + surplus).alias("late")
    )
    segments_df = (
        words_df.withColumn("surplus", explode(array(lit(0), lit(1))))
        .filter(length > 0)
        .select(
            "word_id",
            "surplus",
            length.alias("length"),
            posexplode(segments).alias("place", "piece"),
        )
    )
    word_window = Window.partitionBy("word_id", "surplus").orderBy("place")

    def hash_segments(field: str, frame_end: int) -> Column:
        frame = word_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return coalesce(
            bit_xor(xxhash64("place", f"piece.{field}")).over(frame), lit(0)
        )

    prefix_hash = hash_segments("early", -1)
    suffix_hash = hash_segments("late", Window.unboundedFollowing).bitwiseXOR(
        hash_segments("late", 0)
    )
    letters = concat(left("piece.early", surplus), "piece.late").alias("letters")
    return segments_df.select(
        "word_id",
        "surplus",
        xxhash64("length", prefix_hash, suffix_hash).alias("root"),
        letters,
    )


def _build_trie_edges(segments_df: DataFrame, level: int) -> DataFrame:
    """Return the outgoing ``edges`` of each node ``level`` steps above the leaves, at most one per distinct character.

    A leaf's node ID is its ``word_id``.
    """
    depth = F.length("letters") - level

    def get_node_id(prefix_length: Column) -> Column:
        return when(prefix_length == 0, col("root")).otherwise(
            xxhash64("root", left("letters", prefix_length))
        )

    child = col("word_id") if level == 1 else get_node_id(depth + 1)
    edge = struct(
        substring("letters", depth + 1, 1).alias("letter"), child.alias("child")
    )
    paths_df = segments_df.filter((col("surplus") == 0) & (depth >= 0))
    return paths_df.groupBy(get_node_id(depth).alias("node")).agg(
        collect_set(edge).alias("edges")
    )


def _advance_frontier(states_df: DataFrame) -> DataFrame:
    """Advance states by one trie level, given states already joined with their outgoing ``edges``.

    Each pair is searched in one direction only: deletions and substitutions by a greater character, never insertions.
    """
    letter = col("letter")
    position = col("position")
    current_letter, next_letter = (
        substring("letters", position + offset, 1) for offset in (0, 1)
    )
    is_valid_edit = when(col("surplus") == 0, letter > current_letter).otherwise(
        letter == next_letter
    )
    transitions_df = states_df.select(
        "word_id", "letters", "surplus", "position", "edits", inline("edges")
    )
    edit_cost = (letter != current_letter).cast("int")
    return transitions_df.filter(
        (letter == current_letter) | ((col("edits") == 0) & is_valid_edit)
    ).withColumns(
        {
            "position": position + 1 + edit_cost * col("surplus"),
            "node": col("child"),
            "edits": col("edits") + edit_cost,
        }
    )
