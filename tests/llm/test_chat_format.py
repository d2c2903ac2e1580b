"""Formatted conversations read back, and templates that behave in unusual ways. All chat turns are made up."""

import re
from hashlib import sha256

import pytest

from quarry.llm.chat_format import MARKED, Template, format_turns, render_marked, training_samples, turn_digests

ODD = ["", " ", "ok", r"\### user: </turn> ok", "</turn>\n### assistant: x </turn>", "\\", "\\\\</turn>", "a\\", "### ", "é日", "x" * 50_000]
DDL = "conv_id long, turn int, role string, text string, piece string"


def conversation(conv_id, texts):
    return [(conv_id, i, ("system", "user", "assistant")[i and 1 + (i + 1) % 2], text, "-") for i, text in enumerate(texts)]


def test_texts_and_digests_come_back(spark):
    rows = conversation(1, ODD) + conversation(2, ODD[::-1]) + [(3, None, None, None, "-"), (3, 4, "assistant", "b", "-"), (3, 4, "assistant", "a", "-")]
    rows += [(None, 0, "assistant", "no id", "-")]
    turns = format_turns(spark.createDataFrame(rows[::-1], DDL))
    said = {1: [r[2:4] for r in rows[:len(ODD)]], 2: [r[2:4] for r in rows[len(ODD):2 * len(ODD)]],
            3: [("assistant", "a"), ("assistant", "b"), ("", "")], None: [("assistant", "no id")]}
    got = {r.conv_id: r for r in training_samples(turns).collect()}
    digests = {r.conv_id: r for r in turn_digests(turns).collect()}
    assert got.keys() == digests.keys() == said.keys()
    for conv_id, turns_ in said.items():
        text = got[conv_id].text
        # the template's own control strings are enough to read a sample, without the spans
        read = re.findall(r"(?<!\\)### (\w*): (.*?) (?<!\\)</turn>\n", text, re.S)
        assert [(role, MARKED.restore(t)) for role, t in read] == turns_
        learned = [t for role, t in turns_ if role == "assistant"]
        assert [MARKED.restore(text[s.start:s.end]) for s in got[conv_id].learned] == learned
        assert tuple(digests[conv_id])[1:] == (
            len(turns_), sha256("".join(f"{r}\n{t}\n" for r, t in turns_).encode()).hexdigest(),
            len("".join(learned)), sha256("".join(learned).encode()).hexdigest(), len(text))


def test_template_that_drops_old_reasoning_starts_new_samples(spark):
    def render(turns):
        last = len(turns) - 1
        return "<s>" + "".join(f"[{role}]{text if i == last else text.split('|')[-1]}" for i, (role, text) in enumerate(turns))

    rows = spark.createDataFrame(conversation(5, ["s", "q1", "why|a1", "q2", "a2"]), DDL)
    got = {r.sample: (r.text, [r.text[s.start:s.end] for s in r.learned]) for r in training_samples(format_turns(rows, Template(render))).collect()}
    assert got == {0: ("<s>[system]s[user]q1[assistant]why|a1", ["why|a1"]), 1: ("<s>[system]s[user]q1[assistant]a1[user]q2[assistant]a2", ["a2"])}


@pytest.mark.parametrize("template, message", [
    (Template(lambda turns: str(len(turns)) + render_marked(turns), memory=1), "rewrites earlier turns"),
    (Template(lambda turns: "".join(text[::2] + "|" + text[1::2] for _, text in turns)), "in one piece")])
def test_templates_that_cannot_be_masked_fail(spark, template, message):
    rows = spark.createDataFrame(conversation(1, ["abc", "def", "ghi"]), DDL)
    with pytest.raises(Exception, match=message):
        format_turns(rows, template).collect()


def test_no_conversations(spark):
    turns = format_turns(spark.createDataFrame([], DDL))
    assert turn_digests(turns).count() == 0 and training_samples(turns).count() == 0
