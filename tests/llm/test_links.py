"""URL filters and quotation linking, on rows made up for these tests."""

import random

from reelstar.llm.chat import reply_conversations
from reelstar.llm.url_filters import filter_urls


def test_lists_as_of_fetch_time(spark):
    events = spark.sql("""select * from values
        ('bad.example', 'spam', true, date'2024-01-10'), ('bad.example', 'spam', true, date'2024-01-12'),
        ('bad.example', 'spam', false, date'2024-02-01'), ('BAD.example', 'spam', true, date'2024-03-01'),
        ('x.bad.example', 'adult', true, date'2024-01-01'), (null, 'spam', true, date'2024-01-01') as t(domain, list, listed, changed_at)""")
    captures = spark.sql("""select * from values
        (1, 'http://bad.example/a', date'2024-01-09'), (2, 'http://bad.example/a', date'2024-01-10'),
        (3, 'https://u@X.Bad.example:80?q', date'2024-01-31'), (4, '//bad.example.', date'2024-02-01'),
        (5, 'http://notbad.example', date'2024-01-20'), (6, null, date'2024-01-20'), (7, 'http://bad.example', null),
        (8, 'http://bad.example', date'2025-01-01'), (8, 'http://bad.example', date'2025-01-01') as t(page_id, url, fetched_at)""")
    found = {row["page_id"]: row["lists"] for row in filter_urls(captures, events).collect()}
    assert found == {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: [], 5: [], 6: [], 7: [], 8: ["spam"]}
    assert filter_urls(captures, events.limit(0)).where("blocked").count() == 0


def test_conversations_follow_quotes(spark):
    messages = spark.createDataFrame([  # made-up mail
        ("g", 1, "Shall we meet?\nOn Monday."), ("g", 2, "> Shall we  meet?\n> on monday\nYes."), ("g", 3, "Something else"),
        ("g", 4, ">> Shall we meet?\n>> On Monday.\n> Yes.\nFine."), ("g", 5, "> Never written\nWhat?"), ("h", 1, "> Yes.\nOther group"),
        ("g", 6, None), (None, 7, "lost"), ("g", 3, "Something else"),
    ], "list string, number long, text string")
    rows = {(r["list"], r["number"]): (r["conversation"], r["depth"], r["parent"], r["own_text"])
            for r in reply_conversations(messages, "list", "number").collect()}
    assert rows == {
        ("g", 1): (1, 0, None, "Shall we meet?\nOn Monday."), ("g", 2): (1, 1, 1, "Yes."), ("g", 3): (3, 0, None, "Something else"),
        ("g", 4): (1, 2, 2, "Fine."), ("g", 5): (5, 0, None, "What?"), ("h", 1): (1, 0, None, "Other group"), ("g", 6): (6, 0, None, ""),
        (None, 7): (7, 0, None, "lost"),
    }


def test_every_distinct_message_stays(spark):
    messages = spark.createDataFrame([  # made-up chat
        ("g", 1, "ann", "First."), ("g", 1, "bob", "Second."), ("g", 1, "bob", "First."), ("g", 2, "cy", "> Second.\nTo Bob."),
        ("g", None, "ann", "No number"), ("g", None, "ann", "> First.\nNone either"), ("g", 2, "cy", "> Second.\nTo Bob."),
    ], "list string, number long, name string, text string")
    rows = reply_conversations(messages, "list", "number", author="name").collect()
    texts = {row["message"]: (row["name"], row["own_text"]) for row in rows}
    assert sorted((*texts[row["message"]], texts[row["root"]], row["depth"]) for row in rows) == [
        ("ann", "First.", ("ann", "First."), 0), ("ann", "No number", ("ann", "No number"), 0),
        ("ann", "None either", ("ann", "None either"), 0), ("bob", "First.", ("bob", "First."), 0),
        ("bob", "Second.", ("bob", "Second."), 0), ("cy", "To Bob.", ("bob", "Second."), 1)]


def test_partial_and_nested_quotes_find_their_message(spark):
    messages = spark.createDataFrame([  # made-up mail
        ("g", 1, "Hello all,\n\nWe meet on Monday. Bring the\nlong rope.\n\nWho drives?"), ("g", 2, "Hello all,\nAnother matter."),
        ("g", 3, "> We meet on Monday. Bring the long rope.\nGood."), ("g", 4, "> Bring the long\n> rope.\nWhich?\n> Who drives?\nI do."),
        ("g", 5, ">> Who drives?\nNot me."), ("g", 6, "> Hello all,\n> Another matter.\nYes?"),
        ("g", 7, ">> Bring the long rope.\n> Which?\nThe red one."), ("g", 8, "> long rope.\nFine."),
    ], "list string, number long, text string")
    parents = {row["number"]: row["parent"] for row in reply_conversations(messages, "list", "number").collect()}
    assert parents == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 2, 7: 4, 8: 1}


def test_known_replies_are_found(spark):
    chance = random.Random(3)  # made-up threads: each message quotes all or some sentences of an earlier one
    messages, parent = [], {}
    for group in range(20):
        wrote = []
        for number in range(30):
            sentences = [" ".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=12)).upper() + "." for _ in range(chance.randint(1, 5))]
            quote = ""
            if number and chance.random() < .9:
                parent[group, number] = chance.randrange(number)
                source = wrote[parent[group, number]]
                first = chance.randrange(len(source))
                quote = "> " + "\n> ".join(source[first:chance.randint(first + 1, len(source))]).lower() + "\n"
            wrote.append(sentences)
            messages.append((group, number, quote + " ".join(sentences)))
    found = reply_conversations(spark.createDataFrame(messages, "list long, number long, text string"), "list", "number").collect()
    rows = {(row["list"], row["number"]): row for row in found}
    assert len(found) == len(messages) and {at: row["parent"] for at, row in rows.items() if row["parent"] is not None} == parent
    for (group, number), row in rows.items():
        above, depth = number, 0
        while (group, above) in parent:
            above, depth = parent[group, above], depth + 1
        assert (row["conversation"], row["depth"]) == (above, depth)


def test_no_messages(spark):
    assert reply_conversations(spark.createDataFrame([], "list long, number long, text string"), "list", "number").count() == 0
