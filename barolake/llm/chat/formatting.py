"""Render conversation turns with a chat template and compute digests of the output."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from barolake.llm.chat.compiler import Template
from barolake.llm.chat.syntax import TemplateError

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RENDERED_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": _SPANS_TYPE, "error": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
# Work budget for rendering a template, per input turn and per input character.
_WORK_PER_TURN = 2**16
_WORK_PER_CHARACTER = 32
_CONVERSATIONS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the ``control_strings`` only the template may emit."""

    template: str
    control_strings: tuple[str, ...] = ()
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return (
            self._needs_backslash.sub(r"\g<0>\\", text)
            if self.control_strings
            else text
        )

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text) if self.control_strings else text

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        starts = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        )
        return re.compile("|".join([r"\\", *starts]))


INSTRUCT = ChatFormat(
    template="""
        {%- if turns_before == 0 %}{{ bos_token }}{% endif %}
        {%- for message in messages %}
            {{- '[ROLE]' ~ message.role ~ '[/ROLE]' }}
            {%- if message.role == 'assistant' %}
                {%- generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else %}
                {{- '[INST]' ~ message.content ~ '[/INST]' }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt and turns_after == 0 %}[ROLE]assistant[/ROLE]{% endif -%}
    """,
    control_strings=("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]"),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)
_INSTRUCT_TURN = re.compile(
    r"(?s)\[ROLE\](.*?)\[/ROLE\](?:\[INST\])?(.*?)(?:\[/INST\]|</s>)"
)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = INSTRUCT, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    The output columns are ``conv_id``, ``turns_before``, ``turns_after``, ``text``, ``loss_spans``
    (code point offsets) and ``error``. If rendering fails, ``text`` and ``loss_spans`` are null and
    ``error`` holds the reason. The template receives ``messages`` with ``role`` and ``content``
    escaped.

    To avoid collecting an unbounded conversation in one task, a conversation is split wherever its
    turn number or row count crosses a multiple of ``turns_per_part``, with one output row per part.
    The template also receives each part's ``turns_before`` and ``turns_after``, so it can render
    parts that concatenate into the full conversation.

    Null roles and texts become empty strings, and invalid UTF-8 is replaced with U+FFFD. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are kept as separate
    turns. Rows with a null id form one conversation. Empty input produces empty output.
    """
    template = Template(chat_format.template, chat_format.constants)

    def render_parts(parts: pa.Array) -> pa.Array:
        rendered = [_render(template, chat_format, part) for part in parts.to_pylist()]
        return pa.array(rendered, _RENDERED_TYPE)

    position_cols = ["turns_before", "turns_after"]
    rendered = arrow_udf(render_parts, from_arrow_type(_RENDERED_TYPE))(
        struct("messages", *position_cols)
    )
    parts_df = _group_turns_into_parts(turns_df, turns_per_part).withColumn(
        "rendered", rendered
    )
    return parts_df.select("conv_id", *position_cols, "rendered.*")


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the training content in ``INSTRUCT``-formatted text.

    ``turns_sha256`` hashes every role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Compare them with the source to
    verify that formatting was lossless. Hashing is sequential, so the parts of a long conversation
    are streamed through one task; single-part conversations are not shuffled again.
    """
    is_single_part = col("turns_before") + col("turns_after") == 0
    multipart_df = formatted_df.where(~is_single_part).repartition("conv_id")
    multipart_df = multipart_df.sortWithinPartitions("conv_id", "turns_before")
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    single_part_digests_df = formatted_df.where(is_single_part).mapInArrow(
        _digest_batches, schema
    )
    return single_part_digests_df.union(
        multipart_df.mapInArrow(_digest_batches, schema)
    )


def _group_turns_into_parts(turns_df: DataFrame, part_size: int) -> DataFrame:
    """Group turns into bounded parts, shuffling the text once by conversation and turn range."""
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role, content = (
        coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text")
    )
    conv_id = col("conv_id").cast("long").alias("conv_id")
    turns_df = turns_df.select(
        struct(conv_id, floor(turn / part_size).alias("number")).alias("stretch"),
        struct(turn.alias("turn"), role.alias("role"), content.alias("content")).alias(
            "message"
        ),
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    counts_df = turns_df.groupBy("stretch").count()
    running_total = F.sum("count").over(conv_window.orderBy("stretch.number"))
    counts_df = counts_df.select(
        "stretch",
        (running_total - col("count")).alias("start"),
        F.sum("count").over(conv_window).alias("total"),
    )
    position = row_number().over(Window.partitionBy("stretch").orderBy("message")) - 1
    turns_before = col("start") + col("offset")
    return (
        turns_df.withColumn("offset", floor(position / part_size) * part_size)
        .groupBy("stretch", "offset")
        .agg(sort_array(collect_list("message")).alias("messages"))
        .join(counts_df, "stretch")
        .select(
            "stretch.conv_id",
            "messages",
            turns_before.alias("turns_before"),
            (col("total") - turns_before - size("messages")).alias("turns_after"),
        )
    )


def _render(template: Template, chat_format: ChatFormat, part: dict) -> dict:
    messages = [
        {name: chat_format.escape(message[name]) for name in ("role", "content")}
        for message in part["messages"]
    ]
    num_chars = sum(len(text) for message in messages for text in message.values())
    work_budget = _WORK_PER_TURN * len(messages) + _WORK_PER_CHARACTER * num_chars
    try:
        result = template.render(part | {"messages": messages}, work_budget)
    except TemplateError as error:
        return {"error": str(error)}
    return {"text": result.text, "loss_spans": result.spans}


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _CONVERSATIONS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"] or ""
        formatted_chars += len(text)
        for role, content in _INSTRUCT_TURN.findall(text):
            turns_hash.update(INSTRUCT.unescape(f"{role}\n{content}\n").encode())
            n_turns += 1
        for span in part["loss_spans"] or ():
            loss_text = INSTRUCT.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
