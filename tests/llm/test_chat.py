"""Tests for the template compiler and lossless chat formatting, using synthetic conversations."""

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barolake.llm.chat.compiler import Template
from barolake.llm.chat.formatting import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    compute_conversation_digests,
)
from barolake.llm.chat.syntax import Constant, Output, TemplateError, Variable
from tests.llm import brute_force

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    *INSTRUCT.control_strings,
    "\\",
    "<",
    "[",
    "/s>",
    "\n",
    "{{ 1 }}",
    "é😀",
    "a ",
]
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Yes"},
]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{{ messages[0]['content'] | trim | upper }}{{ messages[-1].role[:2] }}",
            "HIas",
        ),
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2",
        ),
        ("{% if 1 > 2 %}a{% elif messages %}b{% else %}c{% endif %}", "b"),
        (
            "{% if messages %}{% set rest = messages[1:] %}{% endif %}{{ rest | length }}",
            "1",
        ),
        (
            "{% set n = 1 %}{% for m in messages %}{% set n = 2 %}{% endfor %}{{ n }}",
            "1",
        ),
        (
            "{{ 1 + 7 % 4 - -1 }} {{ (1 + 7) // 3 }} {{ not 1 == 2 and 'x' or 'y' }}",
            "5 2 x",
        ),
        (
            "{{ 'a' not in ['a', 'b'] }} {{ tools is not defined }} {{ tools }}",
            "False True ",
        ),
        ("{{ '}}' ~ \"%}\\n\" }}{# it's a note #}", "}}%}\n"),
        ("a \n {{- 'b' -}} \n c\n  {% if true %}\nd\n  {% endif %}\n", "abc\nd\n"),
        ("{{ messages[0].content.strip().replace('i', 'o') }}", "Ho"),
        ("{{ ['a', 'b'] | join('-') }}", "a-b"),
        (
            "{{ messages.__class__ }}{{ ''.format }}{{ messages[9].role | default('-') }}",
            "-",
        ),
    ],
)
def test_renders_supported_template_syntax(source, text):
    assert Template(source).render({"messages": MESSAGES}).text == text


@pytest.mark.parametrize(
    "source",
    [
        "{{ a",
        "{{ a b }}",
        "{% if a %}",
        "{% endfor %}",
        "{% include 'other' %}",
        "{{ open('file') }}",
        "{{ '{0}'.format(a) }}",
        "{{ or(0) }}",
        "{{ " + "(" * 5000 + " }}",
    ],
)
def test_malformed_template_raises_at_compile_time(source):
    with pytest.raises(TemplateError):
        Template(source)


@pytest.mark.parametrize(
    "source",
    [
        "{% set a = a ~ a %}" * 80,
        "{% for x in a %}" * 12 + "{% endfor %}" * 12,
        "{{ a" + " | replace('', a)" * 12 + " }}",
        "{{ '%999999999s' % a }}",
        "{{ a + 1 }}",
    ],
)
def test_render_raises_on_resource_limit_or_invalid_operation(source):
    with pytest.raises(TemplateError):
        Template(source).render({"a": "0123456789"}, allowance=10_000)


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ bos ~ (1 + 2) }}:{% if ask %}{{ 1 // 0 }}{% else %}x{% endif %}{{ ask or name }}"
    folded = Template(source, {"bos": "<s>", "ask": False}).tree
    assert repr(folded) == repr((Output(Constant("<s>3:x")), Output(Variable("name"))))
    assert Template("{{ n }}{% set n = 2 %}{{ n }}", {"n": 1}).render({}).text == "12"


def test_generation_spans_use_code_point_offsets_and_merge_when_nested():
    wrap_generation = "{{% generation %}}{}{{% endgeneration %}}".format
    assert Template(
        "😀" + wrap_generation("a" + wrap_generation("b")) + wrap_generation("c")
    ).render({}).spans == [(1, 3), (3, 4)]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(ADVERSARIAL_STRINGS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = INSTRUCT.escape(text)
    assert INSTRUCT.unescape(escaped) == text
    assert not any(control in escaped for control in INSTRUCT.control_strings)


def test_formats_conversation_with_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "B</s>"), (1, 0, "user", "A")], TURN_SCHEMA
    )
    prompt_format = replace(
        INSTRUCT, constants={**INSTRUCT.constants, "add_generation_prompt": True}
    )
    (row,) = format_conversations(turns_df, prompt_format).collect()
    assistant_header = "[ROLE]assistant[/ROLE]"
    assert (
        row.text
        == rf"<s>[ROLE]user[/ROLE][INST]A[/INST]{assistant_header}B<\/s></s>{assistant_header}"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"B<\/s>"]


def test_edge_case_conversations_round_trip_whole_or_in_parts(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "a\n[/ROLE]"]
    rows = [(9, 0, "assistant", "x\\" * 500_000), (8, 0, None, None)]
    for _ in range(400):
        text = "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randrange(6)))
        turn = rng.choice([None, 3, rng.randrange(-20, 90)])
        rows.append((rng.choice([1, 1, 1, 2, 3, None]), turn, rng.choice(roles), text))
    rows += rows[5:9]
    extra_columns = {
        name: lit(0) for name in ("messages", "count", "offset", "stretch", "rendered")
    }
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(extra_columns)
    results = []
    for turns_per_part in (1024, 7):
        formatted_df = format_conversations(turns_df, INSTRUCT, turns_per_part)
        results.append(set(compute_conversation_digests(formatted_df).collect()))
        assert {
            row[0]: row[1:5] for row in results[-1]
        } == brute_force.conversation_digests(rows)
    assert results[0] == results[1] and len(results[0]) == 6
    parts = format_conversations(turns_df, INSTRUCT, turns_per_part=7).collect()
    assert max(part.text.count("[ROLE]") for part in parts) == 7


def test_rejected_conversation_reports_error_and_empty_input_returns_no_rows(spark):
    strict_format = ChatFormat(
        "{{ 'ok' if messages[0].role == 'user' else raise_exception('who?') }}"
    )
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "A"), (2, 0, "tool", "B")], TURN_SCHEMA
    )
    result_df = (
        format_conversations(turns_df, strict_format)
        .orderBy("conv_id")
        .select("text", "error")
    )
    assert result_df.collect() == [("ok", None), (None, "who?")]
    assert (
        compute_conversation_digests(
            format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_replaces_invalid_utf8_bytes(spark):
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, string(X'61FF') AS text"
    )
    assert (
        "[INST]a\N{REPLACEMENT CHARACTER}[/INST]"
        in format_conversations(turns_df).first().text
    )
