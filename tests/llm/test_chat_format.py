"""Chat formatting: layouts, marks inside texts, and a round trip through formatted text."""

from __future__ import annotations

import json
import random

import pytest

from viewtally.llm.chat_format import Template, canonical_turns, format_chats

SCHEMA = "conv_id long, record string, text string"

# Invented chats, the same one in every layout.
SAME = [
    {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}], "source": {"name": "x", "page": 3}},
    {"messages": [{"role": "user", "content": [{"type": "text", "text": "Hi"}]},
                  {"role": "assistant", "content": [{"type": "text", "text": "Hel"}, {"type": "text", "text": "lo"}]}]},
    {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
    {"prompt": "Hi", "completion": "Hello"},
    {"prompt": "Hi", "response": "Hello", "id": None},
    {"instruction": "Hi", "output": "Hello"},
]


def chats(spark, rows, **options):
    """Turns and learnt texts of each conversation, read back from its formatted parts."""
    template, found = Template(), {}
    for r in format_chats(canonical_turns(spark.createDataFrame(rows, SCHEMA).repartition(3)), **options).collect():
        parts = found.setdefault((r.conv_id, r.record), [])
        parts.append((r.part, list(template.read(r.text)), [template.unescape(r.text[a:b]) for a, b in r.loss]))
    joined = [(key[0], [t for _, turns, _ in sorted(parts) for t in turns], [t for *_, learnt in sorted(parts) for t in learnt], len(parts))
              for key, parts in found.items()]
    return sorted(joined, key=str)


def test_layouts_give_the_same_turns(spark):
    rows = [(i, json.dumps(record), "clash") for i, record in enumerate(SAME)]
    assert chats(spark, rows) == [(i, [("user", "Hi"), ("assistant", "Hello")], ["Hello"], 1) for i in range(len(SAME))]


def test_optional_fields_and_repeated_records(spark):
    record = json.dumps({"system": "Be brief", "instruction": "Add", "input": "1 2", "output": None})
    want = [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "")]
    assert chats(spark, [(7, record, None), (7, record, None), (None, record, None)]) == [(7, want, [""], 1)] * 2 + [(None, want, [""], 1)]


def test_single_turns_form_conversations_of_any_length(spark):
    rng = random.Random(6)
    # Made-up texts of control strings.
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "[TEXT]", "\\", "<", "[", " ", "é", "\n"]
    turns = [(i, rng.choice(["user", "assistant", "system", "tool</s>", None]), "".join(rng.choices(bits, k=rng.randint(0, 6)))) for i in range(400)]
    rows = [(1, json.dumps({"turn": i, "role": role, "text": text}), None) for i, role, text in turns]
    [(conv_id, found, learnt, parts)] = chats(spark, rows, part_chars=500)
    assert found == [(role or "", text) for _, role, text in turns] and parts > 3
    assert learnt == [text for _, role, text in turns if role == "assistant"]


def test_records_that_fit_no_layout_stay_visible(spark):
    odd = [None, "", "no json", "[]", "3", '{"messages": []}', '{"title": "x"}']
    turns = canonical_turns(spark.createDataFrame([(i, r, None) for i, r in enumerate(odd)], SCHEMA))
    assert sorted((r.conv_id, r.text) for r in turns.where("layout is null").collect()) == list(enumerate(odd))
    assert format_chats(turns).count() == 0 == canonical_turns(spark.createDataFrame([], SCHEMA)).count()


def test_marks_that_cannot_be_told_apart_are_refused():
    with pytest.raises(ValueError):
        Template(begin="<<s>>")
