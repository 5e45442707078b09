"""Format conversations as training examples, one for each reply of the assistant. Only built-in functions are used.

A formatted conversation reads ``<s>[SYS]rules[/SYS][INST]question[/INST][REPLY]answer</s>``, and a turn of any other
role reads ``[ROLE]name[TEXT]words[/ROLE]``. Where a text itself holds such a control string, a backslash is put behind
its first character; one that already has backslashes there gets one more, so the escape can always be undone.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.operators.frames import get_shuffle_partitions

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
FALLBACK_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *[mark for marks in ROLE_DELIMITERS.values() for mark in marks],
    *FALLBACK_ROLE_DELIMITERS,
)
CHARS_PER_TASK = 1 << 24

# Every control string starts with one of two characters that occur nowhere else in any of them.
_ESCAPE_PATTERN = "|".join(
    rf"(?<={re.escape(mark[0])})\\*+{re.escape(mark[1:])}" for mark in SPECIAL_TOKENS
)
_TURN_START_PATTERN = "|".join(
    re.escape(marks[0])
    for marks in (*ROLE_DELIMITERS.values(), FALLBACK_ROLE_DELIMITERS)
)
_SPECIAL_TOKEN_PATTERN = "|".join(map(re.escape, SPECIAL_TOKENS))


def build_sft_examples(
    turns: DataFrame,
    keep_unanswered: bool = False,
    chars_per_task: int = CHARS_PER_TASK,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per turn of the assistant.

    An example has ``conv_id``, its number of turns ``n_turns``, whether it ``is_last`` of its conversation, and the
    formatted ``text`` of the reply with all turns before it. Only the reply's own words are trainable: the code points
    from ``loss_start`` up to ``loss_end``, which the closing mark follows. With ``keep_unanswered``, a conversation
    that does not end in a reply gets a last example of all its turns in which nothing is trainable.

    A null text or role is empty. Turns are ordered by number, those without one last, and ties by role and text.
    Repeated rows are all kept, and rows without a ``conv_id`` form one conversation. Other columns are ignored, and no
    rows give no rows. Nothing is cut, so a conversation must fit one cell, as its last example does. Its examples grow
    with the square of its length; where they pass ``chars_per_task``, several tasks share the work.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    conversations = turns.groupBy("conv_id").agg(in_order.alias("turns"))

    size = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda so_far, turn: so_far + F.octet_length(turn["text"]) + 1,
    )
    band_count = F.least(
        F.ceil(size * F.size("turns") / (4 * chars_per_task)), F.size("turns")
    ).cast("int")
    conversations = conversations.withColumn("band_count", band_count)
    short = conversations.filter("band_count = 1").withColumn("band", F.lit(0))
    long = conversations.filter("band_count > 1").withColumn(
        "band", F.explode(F.expr("sequence(0, band_count - 1)"))
    )
    bands = short.unionByName(
        long.repartition(get_shuffle_partitions(turns), "conv_id", "band")
    )
    return _expand_bands(bands, keep_unanswered)


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back, to audit them against their source. Make them with ``keep_unanswered`` to see all turns.

    Per ``conv_id``: ``n_turns`` and ``turns_sha256`` (of role, line break, text, line break for each turn) from its
    last example; ``loss_chars`` and ``loss_sha256`` of all trainable text in order; and ``formatted_chars`` in all.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    read_back = examples.select(
        "conv_id",
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
        F.when(F.col("is_last"), parse_turns("text")).alias("turns"),
    )
    totals = read_back.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss = [
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    ]
    return totals.select("conv_id", "n_turns", "turns_sha256", *loss, "formatted_chars")


def trainable_text() -> Column:
    """The reply under an example's loss mask, as it was before formatting."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were before formatting."""

    def parse(turn: Column) -> Column:
        fields = F.split(turn, _SPECIAL_TOKEN_PATTERN)
        known = [
            F.when(turn.startswith(opening), role)
            for role, (opening, _) in ROLE_DELIMITERS.items()
        ]
        role = F.coalesce(*known, unescape(fields[1]))
        return F.struct(
            role.alias("role"), unescape(F.element_at(fields, -2)).alias("text")
        )

    pieces = F.split(formatted, rf"(?=\[)(?={_TURN_START_PATTERN})")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), parse)


def escape(text: Column) -> Column:
    """Break up every control string in a text."""
    return F.regexp_replace(text, rf"[\[<](?={_ESCAPE_PATTERN})", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([\[<])(?={_ESCAPE_PATTERN})\\", "$1")


def _format_turn(turn: Column) -> Column:
    text, (before_role, before_text, after_text) = escape(turn["text"]), map(
        F.lit, FALLBACK_ROLE_DELIMITERS
    )
    known = [
        F.when(turn["role"] == role, F.concat(F.lit(opening), text, F.lit(closing)))
        for role, (opening, closing) in ROLE_DELIMITERS.items()
    ]
    return F.coalesce(
        *known,
        F.concat(before_role, escape(turn["role"]), before_text, text, after_text),
    )


def _expand_bands(bands: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Format each turn once, then join the turns up to each ending that falls into the row's band."""
    is_reply = F.col("role") == ASSISTANT
    n_turns = F.col("position") + 1
    unanswered = (
        0
        if keep_unanswered
        else F.array_position(F.reverse("turns.role"), ASSISTANT) - 1
    )
    opening, closing = ROLE_DELIMITERS[ASSISTANT]
    reply_chars = F.length(F.element_at("formatted", n_turns)) - len(opening + closing)
    examples = (
        bands.withColumns(
            {
                "formatted": F.transform("turns", _format_turn),
                "last": F.size("turns") - unanswered,
            }
        )
        .select("*", F.posexplode("turns.role").alias("position", "role"))
        .withColumn("is_last", n_turns == F.col("last"))
        .filter(
            (is_reply | F.col("is_last"))
            & (F.pmod(F.xxhash64("position"), "band_count") == F.col("band"))
        )
        .select(
            "conv_id",
            n_turns.cast("long").alias("n_turns"),
            "is_last",
            F.concat_ws("", F.lit(BOS_TOKEN), F.slice("formatted", 1, n_turns)).alias(
                "text"
            ),
            F.when(is_reply, reply_chars).otherwise(0).alias("loss_chars"),
            F.when(is_reply, len(closing)).otherwise(0).alias("closing_chars"),
        )
        .withColumn("loss_end", F.length("text") - F.col("closing_chars"))
    )
    loss_start = F.col("loss_end") - F.col("loss_chars")
    return examples.select(
        "conv_id",
        "n_turns",
        "is_last",
        "text",
        loss_start.alias("loss_start"),
        "loss_end",
    )
