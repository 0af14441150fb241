import json

from tabsynth.llm.tool_calls import link_tool_calls

TOOLS = [("search", "query", "string", True), ("search", "limit", "integer", False), ("now", None, None, None), ("sum", "parts", "array", True), ("sum", "scale", "number", None)]


def link(spark, messages, **options):
    shape = "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, depth int, given int"
    tools = spark.createDataFrame(TOOLS, "name string, parameter string, kind string, required boolean")
    rows = link_tool_calls(spark.createDataFrame([(*m, 0, 0) for m in messages], shape).repartition(3), tools, **options).collect()
    assert len({(r.conv_id, r.call_id) for r in rows}) == len(rows)
    return {(r.conv_id, r.call_id): r for r in rows}


def call(conv, turn, call_id, name, arguments):
    return conv, turn, "assistant", None, call_id, name, arguments


def result(conv, turn, call_id, text="ok"):
    return conv, turn, "tool", text, call_id, None, None


def test_made_up_chats(spark):
    messages = [
        (1, 0, "user", "hi", None, None, None),
        call(1, 1, "a", "search", '{ "query": "é", "limit": 3 }'), result(1, 2, "a", 'say "x"\n'),
        call(1, 3, "b", "sum", '{"scale": 1.50, "parts": "$a"}'), result(1, 4, "b"),
        call(1, 5, "c", "search", '{"query": "$b", "limit": "$a"}'), result(1, 6, "c"),
        call(2, 1, "a", "search", '{"limit": 1.5, "page": null}'), result(2, 0, "a"),
        call(2, 2, "b", "fly", "{}"), result(2, 3, "b"), result(2, 4, "b", "again"),
        call(2, 3, "c", "now", "[1]"), result(2, 9, "z"),
        call(3, 1, "a", "search", '{"query": "$b"}'), call(3, 2, "b", "search", '{"query": "$a"}'), call(3, 3, "c", "search", '{"query": "$a"}'), call(3, 4, "d", "search", '{"query": "$5 off"}'),
        *[result(3, 9, x) for x in "abcd"],
        call(4, 1, "a", "now", None), result(4, 2, "a", None), call(4, 1, None, "now", "{}"), call(None, 1, "a", "now", "{}"),
    ]
    for most in (10_000, 0):
        got = link(spark, messages, broadcast_tools=most)
        assert got[1, "a"].record == '{"arguments":{"limit":3,"query":"é"},"id":"a","name":"search","result":"say \\"x\\"\\n"}'
        assert json.loads(got[1, "b"].record)["arguments"] == {"parts": "$a", "scale": 1.5}
        assert [got[1, x].depth for x in "abc"] == [0, 1, 2]
        assert {k: r.problems for k, r in got.items() if r.problems} == {
            (2, "a"): ["missing argument query", "result before call", "unknown argument page", "wrong type of limit"],
            (2, "b"): ["repeated id", "unknown tool"],
            (2, "c"): ["arguments are no JSON object", "no result"],
            (2, "z"): ["no call"],
            (3, "a"): ["circular reference"],
            (3, "b"): ["circular reference"],
            (3, "c"): ["circular reference"],
            (4, "a"): ["arguments are no JSON object"],
        }
        assert len(got) == 12


def test_broken_arguments_stay_as_text(spark):
    broken = ['{"query": "cut o', '{"query": 1, "query": 2}']
    got = link(spark, [call(1, i, str(i), "search", text) for i, text in enumerate(broken)])
    assert [json.loads(got[1, str(i)].record)["arguments"] for i in range(2)] == broken
    assert all("arguments are no JSON object" in r.problems for r in got.values())


def test_empty_table(spark):
    assert link(spark, []) == {}
