"""Chat conversations as training texts: typed parts, placeholders, loss spans.

Only DataFrame operations. A formatted turn is ``<|turn:role|>`` body ``<|end|>``. The two
characters ``<|`` open marks and nothing else, since roles and texts are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment expands to: image tiles, audio seconds, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

PART = "struct<kind:string,text:string,ref:string,units:bigint>"


def escape(text: Column) -> Column:
    r"""``\`` becomes ``\b`` and ``<`` becomes ``\p``, so no text can open or complete a mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\p"))


def escape_role(role: Column) -> Column:
    r"""Like a text, and ``|`` becomes ``\v``, so a role cannot close its own mark."""
    return F.replace(escape(role), F.lit("|"), F.lit("\\v"))


def unescape(text: Column) -> Column:
    for code, plain in (("\\v", "|"), ("\\p", "<"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """Parts of a turn that is one plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts: array of PART).

    A visit of the parts, in order, turns a text into its escaped characters and an image,
    audio or document into ``<|kind:n|>``, n counting the conversation's attachments from 0.

    Returns conv_id, formatted, attachments (n, kind, ref, tokens: what the placeholder
    expands to) and loss_spans (start, length in code points: the bodies of assistant
    turns). Turns are ordered by turn, then role and parts; repeated rows stay repeated.
    Nulls count as empty: a text, a role, a parts array. An attachment without units has
    none, so 0 tokens. A part of an unknown kind is an error. Rows with a null conv_id form
    one conversation.
    """
    said = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts")).alias("said"),
    )
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    is_text = lambda part: F.coalesce(part["kind"], F.lit("text")) == "text"
    units = lambda part: F.coalesce(part["units"], F.lit(0).cast("long"))
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    files = F.filter(F.flatten(F.transform("turns", lambda t: t["parts"])), lambda part: ~is_text(part))
    attachments = F.transform(
        files,
        lambda part, n: F.struct(
            n.alias("n"), part["kind"].alias("kind"), part["ref"].alias("ref"),
            (units(part) * F.coalesce(rate[part["kind"]], F.raise_error(F.concat(F.lit("unknown part: "), part["kind"])).cast("int"))).alias("tokens"),
        ),
    )
    files_in = lambda parts: F.size(F.filter(parts, lambda part: ~is_text(part)))
    # Each turn with the number of attachments before it, then each part likewise.
    counted = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("n"), F.array().cast("array<int>").alias("before")),
        lambda state, t: F.struct((state["n"] + files_in(t["parts"])).alias("n"), F.concat(state["before"], F.array(state["n"])).alias("before")),
    )["before"]
    visit = lambda parts, before: F.array_join(
        F.transform(
            parts,
            lambda part, i: F.when(is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(
                F.concat(F.lit("<|"), part["kind"], F.lit(":"), (before + files_in(F.slice(parts, F.lit(1), i))).cast("string"), F.lit("|>"))
            ),
        ),
        "",
    )
    opened = lambda t: F.concat(F.lit("<|turn:"), escape_role(t["role"]), F.lit("|>"))
    pieces = F.transform(F.arrays_zip("turns", F.col("before")), lambda x: F.struct(x["turns"]["role"].alias("role"), opened(x["turns"]).alias("open"), visit(x["turns"]["parts"], x["before"]).alias("body")))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, p: F.struct(
            (state["at"] + F.length(p["open"]) + F.length(p["body"]) + len("<|end|>")).alias("at"),
            F.when(
                p["role"] == "assistant",
                F.concat(state["spans"], F.array(F.struct((state["at"] + F.length(p["open"])).alias("start"), F.length(p["body"]).alias("length")))),
            ).otherwise(state["spans"]).alias("spans"),
        ),
    )["spans"]
    return (
        chats.withColumns({"before": counted, "attachments": attachments})
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["open"], p["body"], F.lit("<|end|>"))), "").alias("formatted"),
            "attachments",
            spans.alias("loss_spans"),
        )
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add to formatted conversations what their texts say: ``turns`` (role, text) and
    ``loss_text``, all text under the loss spans. Placeholders stay in the texts as they are."""
    # The text after the last end mark is empty, and every other piece opens with a turn mark.
    ended = F.split("formatted", F.lit("<\\|end\\|>"), F.lit(-1))
    bodies = F.slice(ended, F.lit(1), F.size(ended) - 1)
    turns = F.transform(
        bodies,
        lambda b: F.struct(
            unescape(F.substr(b, F.lit(len("<|turn:") + 1), F.locate("|>", b) - len("<|turn:") - 1)).alias("role"),
            unescape(F.substr(b, F.locate("|>", b) + 2)).alias("text"),
        ),
    )
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"]))), "")
    return formatted.withColumns({"turns": turns, "loss_text": loss})
