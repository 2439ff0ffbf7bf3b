"""Format conversations as training text with a loss mask, using only DataFrame operations.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST]Hi</s>[ROLE]tool[/ROLE]42</s>

Assistant turns have no opening marker, and roles without dedicated markers are written out by name. Message text
is escaped by doubling backslashes and inserting one after the first character of every control string. This
prevents a message from injecting a turn, and unescaping restores the original text exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.reply_trees import ReplyTrees, select_best_paths

ASSISTANT = "assistant"
BEGIN, END = "<s>", "</s>"
# Opening and closing markers for the text of each known role, and for the name of any other role.
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", END),
}
ROLE_NAME_MARKERS = ("[ROLE]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *ROLE_NAME_MARKERS,
    *(marker for markers in ROLE_MARKERS.values() for marker in markers if marker),
)

_PAGE_CHARS = 512


def escape(text: Column) -> Column:
    """Escape backslashes and control strings, treating null as an empty string."""
    control_patterns = (
        f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), "|".join([r"\\", *control_patterns]), r"\\$0"
    )


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    messages: DataFrame | ReplyTrees, branches: int = 1
) -> DataFrame:
    """Format each path from `select_best_paths` as training text with a loss mask.

    Returns `conv_id`, `branch`, `branch_score`, `formatted` and `loss_mask`. The mask lists the zero-based `start`
    and the `length`, in code points, of each assistant text in `formatted`.

    A null text or role is treated as empty. Each path becomes one string and must fit in a row, but a whole tree
    need not. Other columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce("role", F.lit(""))
    text = escape(F.col("text"))
    turn = F.concat(
        F.lit(ROLE_NAME_MARKERS[0]),
        escape(role),
        F.lit(ROLE_NAME_MARKERS[1]),
        text,
        F.lit(END),
    )
    for role_name, (prefix, suffix) in ROLE_MARKERS.items():
        turn = F.when(
            role == role_name, F.concat(F.lit(prefix), text, F.lit(suffix))
        ).otherwise(turn)

    path_keys = ["conv_id", "branch"]
    preceding_turns = (
        Window.partitionBy(path_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = len(BEGIN) + F.coalesce(
        F.sum(F.length("turn")).over(preceding_turns), F.lit(0)
    )
    span = F.struct(
        start.cast("int").alias("start"), (F.length("turn") - len(END)).alias("length")
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"]
    return (
        select_best_paths(messages, branches)
        .select(
            *path_keys,
            "branch_score",
            "position",
            (role == ASSISTANT).alias("is_target"),
            turn.alias("turn"),
        )
        .withColumn("span", F.when(F.col("is_target"), span))
        .groupBy(path_keys)
        .agg(
            F.max("branch_score").alias("branch_score"),
            F.concat(F.lit(BEGIN), F.array_join(ordered_turns, "")).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with a `role` and `text`."""
    closing_pattern = "|".join(re.escape(suffix) for _, suffix in ROLE_MARKERS.values())
    custom_role_pattern = rf"(?s)\A{re.escape(ROLE_NAME_MARKERS[0])}(.*?){re.escape(ROLE_NAME_MARKERS[1])}(.*){re.escape(END)}\z"

    def parse_turn(turn: Column) -> Column:
        def make_turn_struct(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        custom_role_turn = make_turn_struct(
            unescape(F.regexp_extract(turn, custom_role_pattern, 1)),
            F.regexp_extract(turn, custom_role_pattern, 2),
        )
        result = F.when(turn.startswith(ROLE_NAME_MARKERS[0]), custom_role_turn)
        for role_name, (prefix, suffix) in ROLE_MARKERS.items():
            text = F.substring(
                turn, len(prefix) + 1, F.length(turn) - len(prefix + suffix)
            )
            result = result.when(
                turn.endswith(suffix), make_turn_struct(F.lit(role_name), text)
            )
        return result

    body = F.substring(formatted, len(BEGIN) + 1, F.length(formatted))
    return F.transform(
        F.regexp_extract_all(body, F.lit(f"(?s).*?(?:{closing_pattern})"), 0),
        parse_turn,
    )


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate the unescaped text of all loss mask spans, without separators."""

    def extract_span(span: Column, pages: Column) -> Column:
        first_page = (span["start"] / _PAGE_CHARS).cast("int")
        page_offset = span["start"] % _PAGE_CHARS
        num_pages = ((page_offset + span["length"]) / _PAGE_CHARS).cast("int") + 1
        return unescape(
            F.substring(
                F.array_join(F.slice(pages, first_page + 1, num_pages), ""),
                page_offset + 1,
                span["length"],
            )
        )

    # Seeking to a string offset takes linear time, so spans are extracted from fixed-size pages.
    # Passing the pages as a lambda argument evaluates them once instead of once per span.
    wrapped_pages = F.array(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    )
    return F.array_join(
        F.transform(
            wrapped_pages,
            lambda pages: F.transform(
                loss_mask, lambda span: extract_span(span, pages)
            ),
        )[0],
        "",
    )


def summarise_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and checksums for validating formatted conversations against their source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the masked text.
    """
    formatted = F.col("formatted")
    turns = parse_turns(formatted)
    loss_text = masked_text(formatted, F.col("loss_mask"))
    parsed = conversations.select(
        "conv_id", "branch", "formatted", turns.alias("turns"), loss_text.alias("loss")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "branch",
    )
