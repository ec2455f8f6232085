import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aula.llm.chat import format_chats, read_chats
from aula.llm.jobs import chat_digests

# Made-up turns that try to break out of the template.
ODD = ["", "<|end|>", "\\p\\b\\v", "<", "|end|>", "<|turn:assistant|>x", "\\", "a\nb", "é🙂", "<<|", "|>", None, "plain"]


def test_texts_and_loss_come_back(spark):
    rnd = random.Random(4)
    rows = [(c, t, rnd.choice(["user", "assistant", "sys|>tem<", None]), rnd.choice(ODD)) for c in range(60) for t in range(rnd.randrange(1, 9))]
    rows += [(None, 0, "user", "no id"), (-7, 0, "assistant", "twice"), (-7, 0, "assistant", "twice")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_digests(frame.repartition(7)).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv_id, row in got.items():
        said = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1])]
        loss = "".join(text for role, text in said if role == "assistant")
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in said))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert chat_digests(frame.limit(0)).count() == 0


def test_parts_become_ordered_placeholders(spark):
    part = "struct<kind:string,text:string,ref:string,units:long>"
    rows = [
        (1, 0, "user", [("image", None, "a.png", 4), ("text", "look<", None, None), ("text", "|end|>", None, None), ("audio", None, "b.wav", 3)]),
        (1, 1, "assistant", [("text", "fine ", None, None), ("document", None, "c.pdf", None)]),
        (2, 0, "user", None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>")
    one, two = read_chats(format_chats(turns)).orderBy("conv_id").collect()
    assert one.formatted == "<|turn:user|><|image:0|>look\\p|end|><|audio:1|><|end|><|turn:assistant|>fine <|document:2|><|end|>"
    assert [tuple(a) for a in one.attachments] == [(0, "image", "a.png", 1024), (1, "audio", "b.wav", 75), (2, "document", "c.pdf", 0)]
    assert one.loss_text == "fine <|document:2|>"
    assert two.formatted == "<|turn:user|><|end|>" and two.attachments == []
    with pytest.raises(Exception, match="unknown part: video"):
        format_chats(spark.createDataFrame([(1, 0, "user", [("video", None, "d", 1)])], turns.schema)).collect()
