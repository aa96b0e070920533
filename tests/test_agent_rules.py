"""User agents classified by large rule tables, compared with trying every rule."""

import random

from linkpulse.operators.visits import classify_by_rules
from linkpulse.sources.tables import read_table

RULES = "rule_id long, target string, agent_text string, label string"


def plain_label(agent, rules, target, other):
    if agent is None:
        return "Unknown"
    return next((label for _, kind, text, label in rules if kind == target and text is not None and text in agent), other)


def test_ten_thousand_rules_equal_trying_each(spark, sf_small):
    agents = [row[0] for row in read_table(spark, sf_small, "visits").select("user_agent").distinct().collect()]
    rng = random.Random(4)
    texts = [None, "", "é", "X1"]
    while len(texts) < 10_000:
        agent = rng.choice(agents) or "Mozilla"
        start = rng.randrange(len(agent))
        piece = agent[start:start + rng.randint(4, 30)]
        texts.append(piece if rng.random() < 0.05 else piece[::-1] + rng.choice("abcxyz"))
    rng.shuffle(texts)
    order = list(range(len(texts)))
    # The empty text fits every agent, so it goes last.
    order.sort(key=lambda i: texts[i] == "")
    rules = [(n, rng.choice(["browser", "device_type"]), texts[i], f"label{i}") for n, i in enumerate(order)]
    df = spark.createDataFrame([(i, agent) for i, agent in enumerate([*agents, "", "X"])], "n long, user_agent string")
    table = spark.createDataFrame(rng.sample(rules, len(rules)), RULES)
    for row in classify_by_rules(df, table).collect():
        assert row["browser"] == plain_label(row["user_agent"], rules, "browser", "Other")
        assert row["device_type"] == plain_label(row["user_agent"], rules, "device_type", "Desktop")


def test_without_rules(spark):
    df = spark.createDataFrame([(None,), ("a",)], "user_agent string")
    rows = {tuple(row) for row in classify_by_rules(df, spark.createDataFrame([], RULES)).collect()}
    assert rows == {(None, "Unknown", "Unknown"), ("a", "Other", "Desktop")}
