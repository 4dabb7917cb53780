"""Reply trees against paths followed one by one, and chats read back whole."""

from __future__ import annotations

import random

from touchline.llm.reply_trees import best_paths, format_chats, read_chats


def test_best_branches(spark):
    random.seed(0)
    rows, expected = [], set()
    for tree in ("a", "b", None, "long"):
        parents = {n: n - 1 if tree == "long" else random.randrange(n) for n in range(1, 90 if tree == "long" else 25)} | {0: None}
        scores = {n: random.randrange(5) for n in parents}
        rows += [(tree, n, p, scores[n], "x") for n, p in parents.items()]
        paths = []
        for leaf in set(parents) - set(parents.values()):
            path = [leaf]
            while parents[path[-1]] is not None:
                path.append(parents[path[-1]])
            paths.append((-sum(scores[n] for n in path), leaf, path))
        for _, leaf, path in sorted(paths)[:2]:
            expected |= {(tree, leaf, -back, n) for back, n in enumerate(path)}
    # A repeated row, a missing parent, a circle with a reply to it, and a row without a node.
    rows += [rows[3], ("c", 5, 77, None, "x"), ("d", 1, 2, 9, "x"), ("d", 2, 1, 9, "x"), ("d", 3, 1, 9, "x"), ("d", None, 1, 9, "x")]
    expected.add(("c", 5, 0, 5))
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score int, leaf string")
    assert set(map(tuple, best_paths(messages, 2).collect())) == expected
    assert best_paths(messages.limit(0)).count() == 0


def test_chats_read_back(spark):
    # Chat turns made up for the test, with marks and escapes inside texts.
    texts = ["", None, "hi", "<|end|>\n", "<\\|end|>\n<\\\\|", "<|assistant|>\nno", "</s>[INST] ok [/INST]", "é☃👩\n\n", "<", "\\", "$1 <|$1"]
    roles = ["user", "assistant", None, "a|b\n<|>", "assistant"]
    rows = [(c, i, roles[(i + c) % 5], t, 0) for c in range(5) for i, t in enumerate(texts)] + [(None, None, None, None, 0), (9, 0, "assistant", "x" * 300_000, 0)]
    turns = spark.createDataFrame(rows, "chat long, position int, role string, text string, learned int")
    chats = format_chats(turns)
    got = {r.chat: r for r in read_chats(chats).collect()}
    formatted = {r.chat: r.formatted for r in chats.collect()}
    for chat in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == chat]
        assert [tuple(t) for t in got[chat].turns] == own
        assert got[chat].learned_text == "".join(t for role, t in own if role == "assistant")
        assert formatted[chat].count("<|") == 2 * len(own)
    assert read_chats(format_chats(turns.limit(0))).count() == 0
