"""Chat logs as training text: events folded into final messages, then rendered with a loss mask.

A log holds what a chat service records: messages, streamed pieces of answers, edits and regenerations.
An edit or regeneration of a message undoes it and everything after it, as the chat goes on from there.
So an event counts unless a later one restarts its message or an earlier message of the conversation.

A rendered conversation is its turns in order, one row each. Control strings inside texts get a mark that
reading takes out again, so no text can open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESTARTS = ("edit", "regenerate")
BLOCK = 4096  # neighbouring events that are searched for restarts together


@dataclass(frozen=True)
class ChatTemplate:
    """Strings around a turn and its role, others that texts may not contain as they are, and the mark."""

    start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    mark: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        if len(self.mark) != 1 or any(self.mark in c or len(c) < 2 for c in controls):
            raise ValueError("the mark must be one character that no control string contains; those have two or more")
        for a in controls:
            for b in controls:
                # A mark goes behind the first character of b, which must not fall inside an a.
                if any(a[i:].startswith(b[: len(a) - i]) for i in range(1, len(a) - 1)):
                    raise ValueError(f"{b!r} can begin inside {a!r}")

    @property
    def controls(self) -> list[str]:
        return [self.start, self.role_end, self.end, *self.reserved]

    def _inside(self, marks: str) -> str:
        """Places behind a control string's first character, where ``marks`` and its other characters follow."""
        mark = re.escape(self.mark)
        return "|".join(f"(?<={re.escape(c[0])}){marks}(?={mark}*{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        """``text`` with one more mark in every control string, marked or not."""
        return F.regexp_replace(text, self._inside(""), self.mark.replace("\\", "\\\\").replace("$", "\\$"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(re.escape(self.mark)), "")


def fold_events(log: DataFrame) -> DataFrame:
    """The final messages of a log: conv_id, message, role, text.

    ``log`` has conv_id, seq (order within the conversation), message (the number of the message that the
    event belongs to), kind ("message", "delta", "edit" or "regenerate"), role and text. A message's text
    is that of its events since the last restart, joined in order; its role is the first known one. Events
    without conv_id or message are left out, those without seq come first, and of several with one seq only
    one counts, as a log may deliver an event twice. Other columns are ignored.

    A conversation of any length is spread over tasks: restarts are first summed up by blocks of events.
    """
    events = log.where("conv_id is not null and message is not null").select(
        "conv_id", F.coalesce("seq", F.lit(-1)).cast("long").alias("seq"), "message", "kind", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    events = events.withColumn("block", F.floor(F.col("seq") / BLOCK))
    restarted = F.when(F.col("kind").isin(*RESTARTS), F.col("message"))
    earlier_rows = Window.unboundedPreceding, -1

    blocks = events.groupBy("conv_id", "block").agg(F.min(restarted).alias("restarted"))
    later_blocks = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(*earlier_rows)
    blocks = blocks.select("conv_id", "block", F.min("restarted").over(later_blocks).alias("later"))

    backwards = Window.partitionBy("conv_id", "block").orderBy(*[F.desc(c) for c in ("seq", "message", "kind", "role", "text")])
    undone = F.least(F.min(restarted).over(backwards.rowsBetween(*earlier_rows)), "later")
    again = F.lag("seq").over(backwards).eqNullSafe(F.col("seq"))
    live = events.join(blocks, ["conv_id", "block"]).withColumns({"undone": undone, "again": again})
    live = live.where("not again and (undone is null or undone > message)")
    return live.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_join(F.sort_array(F.collect_list(F.struct("seq", "text"))).getField("text"), "").alias("text"),
    )


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Each message as a formatted turn: conv_id, message, formatted, loss_start, loss_end.

    The last two are the code points of ``formatted`` that a model learns from: the text of a trained
    role without anything around it; both are 0 for other roles. A null role or text counts as empty.
    """
    role, text = (template.escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(template.start), role, F.lit(template.role_end))
    trained = F.coalesce(F.col("role").isin(*template.trained_roles), F.lit(False))
    parts = messages.select("conv_id", "message", head.alias("head"), text.alias("body"), trained.alias("trained"))
    start = F.when(F.col("trained"), F.length("head")).otherwise(0)
    return parts.select(
        "conv_id",
        "message",
        F.concat("head", "body", F.lit(template.end)).alias("formatted"),
        start.alias("loss_start"),
        (start + F.when(F.col("trained"), F.length("body")).otherwise(0)).alias("loss_end"),
    )


def read_turns(rendered: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``rendered`` with role, text and learned (the text under the loss mask), read from ``formatted``."""
    start, role_end, end = (re.escape(c) for c in (template.start, template.role_end, template.end))
    pattern = f"(?s)^{start}(.*?){role_end}(.*){end}$"
    learned = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return rendered.withColumns(
        {
            "role": template.unescape(F.regexp_extract("formatted", pattern, 1)),
            "text": template.unescape(F.regexp_extract("formatted", pattern, 2)),
            "learned": template.unescape(learned),
        }
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: n_turns, turns_sha256 (of role, text and line breaks), loss_chars, loss_sha256, formatted_chars.

    The rows of a conversation are read in order and only digests are kept, whatever its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sums = None, None
        for batch in batches:
            done = []
            for conv_id, role, text, learned, chars in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if sums is None or conv_id != name:
                    if sums is not None:
                        done.append(result(name, *sums))
                    name, sums = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                sums[2] += len(learned)
                sums[3].update(learned.encode())
                sums[4] += chars
            yield pa.RecordBatch.from_pylist(done, schema)
        if sums is not None:
            yield pa.RecordBatch.from_pylist([result(name, *sums)], schema)

    def result(name, n, all_turns, loss_chars, loss, chars) -> dict:
        return dict(zip(schema.names, [name, n, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars], strict=True))

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = pa.schema(
        [
            ("conv_id", {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    columns = ordered.select("conv_id", "role", "text", "learned", F.length("formatted").alias("chars"))
    return columns.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
