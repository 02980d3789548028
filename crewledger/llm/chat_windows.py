"""Split conversations into training examples within a token budget, using only Spark built-in functions.

Prefix sums give each turn's token offset in its conversation. Windows are filled greedily with whole turns. Each
starts with context: the active system turn and the earlier turns that fit a history budget. Context is masked from
the loss, so every assistant turn is a training target exactly once.

The same offsets split a conversation into chunks ("chapters") of several windows each, and at most one chapter is
collected into a row. For a conversation too large for one task, the prefix sums are computed in slices.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from crewledger.functions.columns import zero_if_null
from crewledger.llm.chat_template import MARKERS, START, render_turn, unescape
from crewledger.llm.tasks import sanitize_text
from crewledger.operators.ordered import (
    preceding_max,
    build_ordered_groups,
    position,
    running_sum,
)
from crewledger.operators.skew import HotKeys

_MARKER_TOKENS, _START_TOKENS = 2, 1

_SPAN = "struct<history_from: bigint, own_from: bigint, until: bigint, system: struct<tokens: bigint, text: string>>"


@dataclass(frozen=True)
class TokenBudget:
    """Window limits: ``tokens`` in total, of which up to ``history`` may repeat earlier turns."""

    tokens: int = 2048
    history: int = 512
    windows_per_chapter: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens or self.windows_per_chapter < 1:
            raise ValueError(f"{self} leaves no room for new turns")


def rough_token_count(text: Column) -> Column:
    """Estimate the subword token count: one per run of up to six letters and per other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,6}|[^\s\p{L}]"))


def chat_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = rough_token_count,
) -> DataFrame:
    """Build one row per training window from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``first_turn`` is the 1-based position of the window's first new turn and orders windows within a ``conv_id``.
    ``text`` is rendered with ``chat_template``, has ``n_tokens`` tokens, and begins with ``context_turns`` repeated
    turns. ``loss_spans`` holds the 0-based ``start`` and the ``length``, in code points, of each new assistant text.

    Turns are never truncated or dropped: an oversized turn gets a window flagged ``over_budget``, with only the
    system turn as context. A system turn longer than half the budget is not repeated. Null roles and texts are
    treated as empty, null turn numbers sort last, ties are broken by role and text, and duplicate rows count as
    separate turns. A null ``conv_id`` forms its own group. Empty input yields no windows; extra columns are ignored.
    """
    chapter_tokens = budget.tokens * budget.windows_per_chapter
    # Replicate turns near the end of a chapter into the next one, where they serve as history.
    chapters = sequence(
        *[
            floor((col("before") + overlap) / chapter_tokens)
            for overlap in (0, budget.history)
        ]
    )
    turn = struct("before", "tokens", "position", "is_target", "text", "system")
    new_turns = F.filter(
        "turns", lambda turn: turn["before"] >= col("chapter") * chapter_tokens
    )
    spans = aggregate(
        new_turns,
        array().cast(f"array<{_SPAN}>"),
        lambda spans, turn: _extend(spans, turn, budget),
    )
    return (
        _turns_with_token_offsets(turns, budget, count_tokens)
        .select("conv_id", explode(chapters).alias("chapter"), turn.alias("turn"))
        .groupBy("conv_id", "chapter")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            inline(transform(spans, lambda span: _slice_window(col("turns"), span))),
        )
        .select("conv_id", *_render_window(col("context"), col("own")))
        .withColumn("over_budget", col("n_tokens") > budget.tokens)
    )


def target_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each of a window's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )


def _turns_with_token_offsets(
    turns: DataFrame, budget: TokenBudget, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Render each turn and add its token offset (``before``) and the active ``system`` turn."""
    role = col("role")
    text = col("said")
    tokens = col("tokens")
    sanitized_df = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("said"),
    ).withColumn(
        "tokens", zero_if_null(count_tokens(text)).cast("bigint") + _MARKER_TOKENS
    )
    offset = col("upto") - tokens
    repeatable_turn = when(
        2 * tokens <= budget.tokens,
        struct(tokens, render_turn(role, text).alias("text")),
    )
    system = when(
        role == "system", struct(offset.alias("before"), repeatable_turn.alias("turn"))
    )
    return (
        build_ordered_groups(
            sanitized_df,
            "conv_id",
            ["unnumbered", "turn", "role", "said"],
            HotKeys(turns, "conv_id"),
        )
        .scan(position=position(), upto=running_sum("tokens"))
        .scan(system=preceding_max(system))
        .rows()
        .select(
            "conv_id",
            "position",
            "tokens",
            offset.alias("before"),
            (role == "assistant").alias("is_target"),
            render_turn(role, text).alias("text"),
            when(role != "system", col("system")).alias("system"),
        )
    )


def _extend(spans: Column, turn: Column, budget: TokenBudget) -> Column:
    """Append a new span of token offsets if the turn does not fit in the last one."""
    system = turn["system"]
    capacity = budget.tokens - _START_TOKENS - zero_if_null(system["turn"]["tokens"])
    lookback_start = turn["before"] - greatest(
        least(capacity - turn["tokens"], lit(budget.history)), lit(0)
    )
    # History starts after the system turn, which is already prepended to the window.
    history_from = greatest(
        lookback_start, system["before"] + system["turn"]["tokens"], lit(0)
    )
    window_end = greatest(history_from + capacity, turn["before"] + turn["tokens"])
    fits = turn["before"] + turn["tokens"] <= try_element_at(spans, lit(-1))["until"]
    new_span = struct(history_from, turn["before"], window_end, system["turn"]).cast(
        _SPAN
    )
    return when(fits, spans).otherwise(array_append(spans, new_span))


def _slice_window(turns: Column, span: Column) -> Column:
    def filter_turns(start: Column, end: Column) -> Column:
        return F.filter(
            turns,
            lambda turn: (turn["before"] >= start)
            & (turn["before"] + turn["tokens"] <= end),
        )

    history = transform(
        filter_turns(span["history_from"], span["own_from"]),
        lambda turn: struct(turn["tokens"].alias("tokens"), turn["text"].alias("text")),
    )
    context = concat(array_compact(array(span["system"])), history)
    return struct(
        context.alias("context"),
        filter_turns(span["own_from"], span["until"]).alias("own"),
    )


def _render_window(context: Column, new_turns: Column) -> list[Column]:
    opener, closer = MARKERS["assistant"]

    def add_span(acc: Column, turn: Column) -> Column:
        length = F.length(turn["text"])
        span = struct(
            (acc["at"] + len(opener)).alias("start"),
            (length - len(opener + closer)).alias("length"),
        )
        spans = when(turn["is_target"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    prefix = concat_ws("", lit(START), context["text"])
    empty_spans = array().cast("array<struct<start: int, length: int>>")
    loss_spans = aggregate(
        new_turns,
        struct(F.length(prefix).alias("at"), empty_spans.alias("spans")),
        add_span,
    )["spans"]
    token_counts = concat(context["tokens"], new_turns["tokens"])
    return [
        new_turns[0]["position"].alias("first_turn"),
        concat_ws("", prefix, new_turns["text"]).alias("text"),
        aggregate(
            token_counts, lit(_START_TOKENS).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_tokens"),
        size(context).alias("context_turns"),
        loss_spans.alias("loss_spans"),
    ]
