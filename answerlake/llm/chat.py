"""Format reply trees as chat-template conversations with a loss mask.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are escaped by
inserting a backslash after every ``<`` that is followed by ``|`` or a backslash. This keeps
special tokens out of the content, leaves ordinary text unchanged, and is reversible.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    decode,
    encode,
    equal_null,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    nanvl,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from answerlake.llm.frames import bind, materialize_lookup_table, with_rank
from answerlake.operators.skew import skew_join
from answerlake.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Replaces newlines within a role, since a literal newline would terminate the role.
_ROLE_NEWLINE_ESCAPE = "<|newline|>"
# The UTF-32 decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
_PATH_SUM_COLUMNS = ("score_sum", "n_scored", "n_turns")
# Trees with more rows than this are split across tasks.
_TREE_ROWS_PER_TASK = 1000


def format_reply_trees(
    messages: DataFrame,
    n_branches: int | None = 1,
    train_on_turn_end: bool = False,
    contents: DataFrame | None = None,
) -> DataFrame:
    """Format the top ``n_branches`` root-to-leaf paths of each tree, or all paths if ``None``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. Role and text may instead come from a separate ``contents`` table,
    keyed by tree and message id. The result has ``tree_id``, ``leaf_id``, ``branch`` (one-based),
    ``branch_score``, ``n_turns`` and the two fields of :func:`format_turns`.

    Branches are ranked by the mean score of their scored messages, unscored branches last; ties
    go to the longer branch, then to the smaller leaf id. See :func:`enumerate_paths` for how
    malformed trees are handled. Messages are deduplicated by keeping the first by role and text.
    """
    paths, jump_tables = enumerate_paths(messages)
    path_nodes = materialize(
        _expand_path_nodes(_select_top_branches(paths, n_branches), jump_tables)
    )
    conversations = _collect_turns(
        path_nodes, messages if contents is None else contents
    )
    formatted = format_turns(col("turns"), train_on_turn_end)
    return conversations.select("path.*", inline(array(formatted)))


def enumerate_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return one row per root-to-leaf path, and the jump tables needed to traverse the paths.

    A path has its leaf as ``node``, a struct of ``tree`` and ``id``, with ``branch_score`` and
    ``n_turns``. Jump table *k* maps each ``node`` to its ancestor 2 ** *k* levels up (``above``).

    Uses pointer jumping: each message holds the sums over a segment of the path to its root. A
    self-join appends the adjacent segment, so a depth of *n* takes log2(*n*) passes. No pass has
    more than one row per message, however many leaves share a long path prefix.

    A message with a null or missing parent is a root, and one without an id is dropped. Null tree
    ids form one tree. A leaf descending from a cycle has no path. Duplicate messages use their
    minimum parent id and maximum score; NaN scores are treated as null.
    """
    segments = _build_parent_pointers(messages)
    resolved = segments.filter("above IS NULL")
    pending = segments.filter("above IS NOT NULL")
    parents = pending.select(col("above").alias("node")).distinct()
    jump_tables, prev_n_pending = [], None
    # Each pass resolves some messages to their root; no progress means the rest lead into cycles.
    while (n_pending := pending.count()) not in (0, prev_n_pending):
        jump_tables.append(pending.select("node", "above"))
        next_segments = resolved.union(pending).select(
            "node", struct("above", *_PATH_SUM_COLUMNS)
        )
        sums = (
            (col(name) + col("onward")[name]).alias(name) for name in _PATH_SUM_COLUMNS
        )
        joined = skew_join(pending, next_segments.toDF("above", "onward"), ["above"])
        segments = materialize(joined.select("node", "onward.above", *sums))
        resolved = resolved.union(segments.filter("above IS NULL"))
        pending = segments.filter("above IS NOT NULL")
        prev_n_pending = n_pending
    # Round so that floating-point summation order cannot affect tie-breaking.
    mean_score = F.round(try_divide("score_sum", "n_scored"), 9).alias("branch_score")
    return (
        resolved.join(parents, "node", "left_anti").select(
            "node", mean_score, "n_turns"
        ),
        jump_tables,
    )


def format_turns(turns: Column, train_on_turn_end: bool = False) -> Column:
    """Format an array of ``role`` and ``text`` as a struct of ``formatted`` and ``loss_spans``.

    Each assistant text gets a span with a zero-based ``start`` and a ``length``, in code points.
    With ``train_on_turn_end`` it includes the end marker. A null role or text is treated as empty.
    """

    def render_turn(turn: Column) -> Column:
        role = _replace(escape(turn["role"]), "\n", _ROLE_NEWLINE_ESCAPE)
        return struct(
            concat(lit(TURN_START), role, lit("\n")).alias("head"),
            concat(escape(turn["text"]), lit(f"{TURN_END}\n")).alias("body"),
            (turn["role"] == "assistant").alias("bears_loss"),
        )

    def build_loss_span(part: Column, end: Column) -> Column:
        length = F.length(part["body"])
        suffix_length = 1 if train_on_turn_end else 1 + len(TURN_END)
        span = struct(
            (end - length).alias("start"), (length - suffix_length).alias("length")
        )
        return when(part["bears_loss"], span)

    def assemble(parts: Column) -> Column:
        texts = transform(parts, lambda part: concat(part["head"], part["body"]))
        lengths = transform(
            parts, lambda part: F.length(part["head"]) + F.length(part["body"])
        )
        spans = array_compact(zip_with(parts, _prefix_sums(lengths), build_loss_span))
        return struct(
            concat_ws("", texts).alias("formatted"), spans.alias("loss_spans")
        )

    return bind(transform(turns, render_turn), assemble)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = _replace(
            substr(header, lit(len(TURN_START) + 1)), _ROLE_NEWLINE_ESCAPE, "\n"
        )
        text = substr(turn, F.length(header) + 2)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
        return unescape(decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"))

    # Fixed-width UTF-32 allows direct indexing; UTF-8 would need a scan from the start per span.
    return bind(
        encode(formatted, "UTF-32"),
        lambda utf32: concat_ws(
            "", transform(loss_spans, lambda span: extract_span(utf32, span))
        ),
    )


def escape(text: Column) -> Column:
    """Reversibly escape every ``<|`` in a text. Invalid UTF-8 bytes become U+FFFD."""
    valid_text = make_valid_utf8(coalesce(text, lit("")))
    return _replace(_replace(valid_text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return _replace(text, "<\\", "<")


def _build_parent_pointers(messages: DataFrame) -> DataFrame:
    """Materialize each ``node`` with its initial sums and its parent (``above``, null at roots)."""
    nodes = materialize(
        messages.filter(isnotnull("message_id"))
        .groupBy("tree_id", "message_id")
        .agg(
            F.min("parent_id")
            .cast(messages.schema["message_id"].dataType)
            .alias("parent_id"),
            F.max(nanvl(col("score").cast("double"), lit(None))).alias("score"),
        )
        .select(
            _node_key("message_id").alias("node"),
            _node_key("parent_id").alias("parent"),
            "score",
        )
    )
    parents = nodes.select(col("node").alias("parent"), col("node").alias("above"))
    sums = (
        coalesce("score", lit(0.0)),
        isnotnull("score").cast("long"),
        lit(1).cast("long"),
    )
    pointers = skew_join(nodes, parents, ["parent"], "left").select(
        "node", "above", *sums
    )
    return materialize(pointers.toDF("node", "above", *_PATH_SUM_COLUMNS))


def _select_top_branches(paths: DataFrame, n_branches: int | None) -> DataFrame:
    """Rank each tree's paths as ``branch`` and keep the top ones; no task sorts a whole tree."""
    score = col("branch_score")
    sort_key = struct(isnull(score), -score, -col("n_turns"), "node.id")
    keyed = paths.withColumns({"tree_id": col("node.tree"), "order": sort_key})
    if n_branches is None:
        ranked = with_rank(materialize(keyed), ["tree_id"], ["order"])
        return ranked.withColumn("branch", (col("rank") + 1).cast("int"))
    # Spark applies this limit in every task before the shuffle.
    branch_rank = row_number().over(Window.partitionBy("tree_id").orderBy("order"))
    return keyed.withColumn("branch", branch_rank).filter(col("branch") <= n_branches)


def _expand_path_nodes(
    branches: DataFrame, jump_tables: Sequence[DataFrame]
) -> DataFrame:
    """List each ``node`` per ``path`` with its distance ``up`` from the leaf, longest jumps first."""
    leaf_id = col("node.id").alias("leaf_id")
    path = struct("tree_id", leaf_id, "branch", "branch_score", "n_turns")
    path_nodes = branches.select(path.alias("path"), "node", lit(0).alias("up"))
    for level in reversed(range(len(jump_tables))):
        ancestor = struct(
            col("above").alias("node"), (col("up") + (1 << level)).alias("up")
        )
        path_nodes = (
            skew_join(path_nodes, jump_tables[level], ["node"], "left")
            .select("path", inline(array(struct("node", "up"), ancestor)))
            .filter("node IS NOT NULL")
        )
    return path_nodes


def _collect_turns(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each ``path`` with its ``turns`` in root-to-leaf order."""
    tree_sizes = contents.groupBy(col("tree_id").alias("large_tree")).count()
    large_trees = materialize_lookup_table(
        tree_sizes.filter(col("count") > _TREE_ROWS_PER_TASK).drop("count")
    )
    payload = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    inputs = path_nodes, contents.select(
        _node_key("message_id").alias("node"), payload.alias("said")
    )
    small_inputs, large_inputs = (
        [
            df.join(large_trees, equal_null("node.tree", "large_tree"), join_type)
            for df in inputs
        ]
        for join_type in ("left_anti", "left_semi")
    )
    turns = _collect_turns_by_tree(*small_inputs)
    return (
        turns
        if large_trees.isEmpty()
        else turns.union(_collect_turns_by_message(*large_inputs))
    )


def _collect_turns_by_tree(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Collect turns for small trees, partitioning by tree so that texts are shuffled only once."""
    combined = contents.unionByName(path_nodes, allowMissingColumns=True).select(
        "*", "node.tree"
    )
    return (
        combined.repartition("tree")
        .withColumn("said", F.min("said").over(Window.partitionBy("tree", "node")))
        .filter("path IS NOT NULL")
        .groupBy("tree", "path")
        .agg(sort_array(collect_list(_turn_with_position())).alias("turns"))
        .drop("tree")
    )


def _collect_turns_by_message(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Collect turns for large trees: join by message, then reshuffle the selected texts by path."""
    sorted_turns = sort_array(collect_set(_turn_with_position())).alias("found")
    grouped = (
        skew_join(path_nodes, contents, ["node"]).groupBy("path").agg(sorted_turns)
    )
    deduplicated_turns = F.filter(
        "found",
        lambda turn, index: ~turn["place"].eqNullSafe(get("found", index - 1)["place"]),
    )
    return grouped.select("path", deduplicated_turns.alias("turns"))


def _turn_with_position() -> Column:
    return struct((-col("up")).alias("place"), "said.role", "said.text")


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums, doubling the stride on each pass."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    last_level = floor(log2(greatest(size(values) - 1, lit(1))))
    return aggregate(sequence(lit(0), last_level), values, scan_step)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _node_key(id_column: str) -> Column:
    return struct(col("tree_id").alias("tree"), col(id_column).alias("id"))
