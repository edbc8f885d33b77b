"""Format conversations for training, with a loss mask, using only native Spark expressions.

    <|im_start|>user<|im_sep|>Hello<|im_more|>Anyone there?<|im_end|>
    <|im_start|>assistant<|im_sep|>Yes.<|im_end|>

Consecutive turns with the same role are merged into one block. The format is lossless: `parse_turns` recovers every
role and text, and escaping prevents text from injecting control tokens.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from hazeline.llm.corpus import sanitise_text
from hazeline.llm.stages import store
from hazeline.operators.joins import join_lookup


@dataclass(frozen=True)
class ChatTemplate:
    r"""Block delimiters and other reserved control tokens that must not appear unescaped in text.

    A control token in a role or text is escaped with a backslash after its first character, as in `<\/s>`. If it
    already has backslashes there, one more is added. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    between: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self._controls()
        forbidden = {token[:1] for token in tokens} | {"\\"}
        if any(
            len(token) < 2 or token[0] in "\\\n" or forbidden & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "A control string needs a first character that occurs nowhere else in any of them"
            )
        if any(
            longer.startswith(shorter) for shorter, longer in permutations(tokens, 2)
        ):
            raise ValueError("No control string may begin with another")

    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.after_role, self.between, self.end, *self.reserved)

    def _openers(self) -> str:
        """Build a regex matching the first character of a control token, with any number of backslashes after it."""
        prefixes = sorted({token[0] for token in self._controls()})
        suffixes = (
            "|".join(re.escape(tok[1:]) for tok in self._controls() if tok[0] == prefix)
            for prefix in prefixes
        )
        return "|".join(
            rf"{re.escape(prefix)}(?=\\*+(?:{suffix}))"
            for prefix, suffix in zip(prefixes, suffixes)
        )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in `text`."""
        return regexp_replace(text, self._openers(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, rf"({self._openers()})\\", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def _turn_sort_keys() -> list[Column]:
    return [col("turn").isNull(), col("turn"), col("role"), col("text")]


def _assign_parts(turns: DataFrame, part_turns: int, part_bytes: int) -> DataFrame:
    """Add a `part` column, assigned by a distributed sort for oversized conversations and null for all others."""
    keyed = turns.withColumn("conversation", struct("conv_id"))
    size = octet_length("text") + 1
    sizes = keyed.groupBy("conversation").agg(
        ((count("*") > part_turns) | (F.sum(size) > part_bytes)).alias("oversized"),
        least(ceil(part_bytes / F.max(size)), lit(part_turns)).alias("per_part"),
    )
    oversized = store(sizes.filter("oversized"), "long-conversations")
    null_part = lit(None).cast("long").alias("part")
    if oversized.isEmpty():
        return turns.select("*", null_part)
    flagged = join_lookup(keyed, oversized, ["conversation"], "left")
    partitioned = flagged.filter("oversized").repartitionByRange(
        "conv_id", *_turn_sort_keys(), spark_partition_id()
    )
    part = "monotonically_increasing_id() div per_part AS part"
    split = store(
        partitioned.sortWithinPartitions("conv_id", *_turn_sort_keys()).selectExpr(
            *turns.columns, part
        ),
        "parts",
    )
    return (
        flagged.filter("oversized IS NULL")
        .select(*turns.columns, null_part)
        .union(split)
    )


def _merge_consecutive_roles(conversations: DataFrame) -> DataFrame:
    """Group the sorted `turns` array into `blocks`, each holding a role and the texts of its consecutive turns."""
    turns, starts = col("turns"), col("starts")

    def append_role_change(acc: Column, index: Column) -> Column:
        same_role = turns[index].role.eqNullSafe(get(turns, index - 1).role)
        return when(same_role, acc).otherwise(array_append(acc, index))

    def build_block(start: Column, index: Column) -> Column:
        run = F.slice(
            turns, start + 1, coalesce(get(starts, index + 1), F.size(turns)) - start
        )
        return struct(turns[start].role.alias("role"), run.text.alias("texts"))

    changes = aggregate(
        sequence(lit(0), F.size(turns) - 1),
        array().cast("array<int>"),
        append_role_change,
    )
    return conversations.withColumn("starts", changes).withColumn(
        "blocks", transform(starts, build_block)
    )


def _compute_loss_spans(blocks: Column, template: ChatTemplate) -> Column:
    """Compute the loss spans by folding over the blocks while tracking the offset in the formatted text."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        def add_text(acc: Column, text: Column) -> Column:
            span = struct(acc.position.alias("start"), length(text).alias("length"))
            spans = when(
                block.role.isin(*template.trained_roles), array_append(acc.spans, span)
            )
            return make_state(
                acc.position + length(text) + len(template.between),
                spans.otherwise(acc.spans),
            )

        header_len = len(template.start) + length(block.role) + len(template.after_role)
        end_adjustment = len(template.end) + 1 - len(template.between)
        seed = make_state(state.position + header_len, state.spans)
        return aggregate(
            block.texts,
            seed,
            add_text,
            lambda acc: make_state(acc.position + end_adjustment, acc.spans),
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, length: int>>")
    )
    return aggregate(blocks, initial_state, add_block, lambda acc: acc.spans)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, n_turns, text, loss_spans).

    `loss_spans` holds the zero-based start and the length, in code points, of every text from a trained role.

    Each conversation yields one row with a null `part`, unless it exceeds `part_turns` or `part_bytes`. It is then split
    into parts of at most that size, formatted in parallel. Concatenating them by `part` gives the full conversation.

    Null roles and texts are treated as empty, null turns sort last, and rows with a null conv_id form one conversation.
    Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    rows = turns.select(
        "conv_id", col("turn").cast("long"), sanitise_text("role"), sanitise_text()
    )
    ordered = sort_array(collect_list(struct(*_turn_sort_keys())))
    escaped = transform(
        ordered,
        lambda turn: struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    conversations = (
        _assign_parts(rows, part_turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(escaped.alias("turns"))
    )

    def render_block(block: Column) -> Column:
        texts = array_join(block.texts, template.between)
        header = concat(lit(template.start), block.role, lit(template.after_role))
        return concat(header, texts, lit(f"{template.end}\n"))

    return _merge_consecutive_roles(conversations).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        array_join(transform("blocks", render_block), "").alias("text"),
        _compute_loss_spans(col("blocks"), template).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into an array of (role, text) structs."""

    def parse_block(block: Column) -> Column:
        role = template.unescape(block[0]).alias("role")
        texts = F.split(block[1], re.escape(template.between))
        return transform(
            texts,
            lambda escaped: struct(role, template.unescape(escaped).alias("text")),
        )

    blocks = regexp_extract_all(
        text, lit(f"(?s){re.escape(template.start)}(.*?){re.escape(template.end)}"), 1
    )
    roles_and_texts = transform(
        blocks, lambda block: F.split(block, re.escape(template.after_role))
    )
    return flatten(transform(roles_and_texts, parse_block))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the training target: the loss spans of a formatted text, unescaped and joined without a separator."""
    texts = transform(
        loss_spans,
        lambda span: template.unescape(substring(text, span.start + 1, span["length"])),
    )
    return array_join(texts, "")
