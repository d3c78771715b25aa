"""Chat templates and formatted conversations. All turns are made up for the tests."""

import pytest

from geomonitor.llm.chat_format import conversation_digests, escape, format_conversations, read_turns, unescape
from geomonitor.llm.chat_template import TemplateError, compile_template, parse
from geomonitor.llm.tables import prepared

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int, formatted string"


def render(source, **values):
    pieces = compile_template(source, {"loud": lambda t: t.upper()}, values)(values)
    return "".join(p[0] for p in pieces if p)


def test_template_language():
    turns = [{"role": "user", "text": "a"}, {"role": "assistant", "text": "b"}]
    source = ("{% for m in turns %}{% if loop.first %}<{% elif m.role == 'user' and not loop.last %}?{% else %}"
              "{{ ',' + (m.text | loud) }}{% endif %}{% if loop.last or false %}>{{ loop.index }}{% endif %}{% endfor %}")
    assert render(source, turns=turns) == "<,B>2"
    assert render("a {{- 1 -}} b {%- if true -%} c {% endif %}", x=0) == "a1bc "
    assert render("{{ x.missing }}{{ x.text }}", x={"text": 3}) == "3"


def test_constants_are_folded():
    assert parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}") == [("text", "abc"), ("text", "d")]
    assert parse("{% if x and false or true %}y{% endif %}")[0][0] == "if"


@pytest.mark.parametrize("source", [
    "{% for x in %}{% endfor %}", "{% if x %}", "{% endif %}", "{{ x | unknown }}", "{{ other }}", "{{ x + }}", "{% run %}", "{{ 'a' + 1 }}", "{{ x %}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        render(source, x=1)


def test_templates_reach_no_attributes():
    with pytest.raises(TemplateError):
        render("{{ x.__class__ }}", x="text")
    assert render("{{ x.__class__ }}", x={}) == ""


@pytest.mark.parametrize("text", ["</turn>", r"<\</turn><turn>", r"<\\turn> <says>", "<", "\\", "< turn>", "", "a\r\n</turn"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<turn>", "<says>", "</turn>"))


def test_conversations_are_read_back_unchanged(spark):
    turns = {
        1: [(0, "system", "</turn>\n<turn>assistant<says>no"), (1, "user", "é漢🙂"), (2, "assistant", r"<\turn> ok"), (3, "assistant", "")],
        2: [(None, None, None), (0, "assistant", "x" * 50), (0, "assistant", "x" * 50), (1, "as</turn>k", "y" * 90), (2, "assistant", "z" * 70)],
        None: [(5, "user", "without an id")],
    }
    rows = [(c, t, r, x, 9, "clash") for c, own in turns.items() for t, r, x in own]
    conversations = prepared(spark).createDataFrame(rows[::-1], SCHEMA)
    for part_chars in (100, 1 << 20):
        found = {}
        for row in sorted(format_conversations(conversations, part_chars=part_chars).collect(), key=lambda r: r.part):
            said, learned = found.setdefault(row.conv_id, ([], []))
            said += read_turns(row.formatted)
            learned += [unescape(row.formatted[a:b]) for a, b in row.learned]
        assert found == {c: ([(r or "", x or "") for _, r, x in own], [x for _, r, x in own if r == "assistant"]) for c, own in turns.items()}
    whole, cut = (sorted(map(tuple, conversation_digests(format_conversations(conversations, part_chars=n)).collect()), key=str) for n in (1 << 20, 10))
    assert whole == cut and [r[1] for r in whole] == [4, 5, 1]


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(prepared(spark).createDataFrame([], SCHEMA))).count() == 0
