import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.chat import WindowSettings, build_chat_windows, select_window_spans
from footfall.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse_turns,
    render_turn,
    unescape,
)
from footfall.llm.tokens import read_tokenizer
from footfall.session import create_local_df
from tests.llm.support import make_text
from tests.support.tables import collect_rows


def make_conversations_df(spark, rows):
    """Build a DataFrame of chat turns. All turns in these tests are synthetic."""
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(["section", "count", "number"], F.lit("other"))
    ).repartition(3)


def get_sorted_windows(windows, conv_id):
    return sorted(
        (w for w in windows if w["conv_id"] == conv_id), key=lambda w: w["first_turn"]
    )


def extract_new_turns(windows):
    return [
        turn for w in windows for turn in list(parse_turns(w["text"]))[w["n_context"] :]
    ]


def extract_loss_texts(windows):
    return [
        unescape(w["text"][s["start"] : s["end"]])
        for w in windows
        for s in w["loss_spans"]
    ]


def test_escaping_prevents_template_injection_via_text_or_role():
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(token[1:] for token in CONTROL_STRINGS),
        *"\\\\[<>/ a\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    for _ in range(2000):
        roles = ["user", "assistant", "system", make_adversarial_text()]
        turns = [Turn(rng.choice(roles), make_adversarial_text()) for _ in range(3)]
        assert (
            list(
                parse_turns(
                    "<s>" + "".join("".join(render_turn(turn)) for turn in turns)
                )
            )
            == turns
        )
        assert not any(token in escape(turns[0].text) for token in CONTROL_STRINGS)
    assert escape(r"C:\dir [1] <b>") == r"C:\dir [1] <b>"


def test_spans_include_system_turn_and_history_within_budget():
    settings = WindowSettings(budget=101, history_turns=2, history_tokens=35)
    assert list(
        select_window_spans([10, 60, 10, 20, 30, 30, 75, 200, 5], 0, True, settings)
    ) == [
        ([], range(0, 4)),
        ([0, 2, 3], range(4, 6)),
        ([0], range(6, 7)),
        ([0], range(7, 8)),
        ([0], range(8, 9)),
    ]


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_loss_covers_each_assistant_turn_once_within_token_budget(spark, section_turns):
    turns = [Turn("system", "Be brief.")]
    turns += [
        Turn(("user", "assistant")[n % 2], f"{make_text(n, n % 9)} </s>")
        for n in range(200)
    ]
    settings = WindowSettings(
        budget=150, history_tokens=60, section_turns=section_turns
    )
    rows = [(1, 1000 * n, *turn) for n, turn in enumerate(turns)]
    windows = get_sorted_windows(
        collect_rows(build_chat_windows(make_conversations_df(spark, rows), settings)),
        1,
    )
    assert extract_new_turns(windows) == turns
    assert extract_loss_texts(windows) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]

    tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer(None, "piece_bpe_32k.model")
    )
    for window in windows[1:]:
        system_turn, *history = list(parse_turns(window["text"]))[: window["n_context"]]
        assert system_turn == turns[0] and 1 <= len(history) <= 2
        assert (
            history == turns[window["first_turn"] - len(history) : window["first_turn"]]
        )
        assert len(window["input_ids"]) <= 150 and not window["over_budget"]
        loss_tokens = [
            token
            for token, in_loss in zip(
                window["input_ids"], window["loss_mask"], strict=True
            )
            if in_loss
        ]
        answers = [escape(text) for text in extract_loss_texts([window])]
        assert loss_tokens == [
            token for text in answers for token in tokenizer.encode(text, add_eos=True)
        ]


def test_handles_nulls_duplicates_and_oversized_turns(spark):
    long_text = make_text(1, 20_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, None, "no role"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "a tie"),
        (None, 0, "tool", ""),
        (2, 0, "user", "short"),
        (2, 1, "assistant", long_text),
    ]
    windows = collect_rows(build_chat_windows(make_conversations_df(spark, rows)))
    assert [window["text"] for window in get_sorted_windows(windows, 1)] == [
        "<s>[INST][/INST][ROLE][/ROLE]no role[/TURN]"
        "[REPLY]a tie</s>[REPLY]twice</s>[REPLY]twice</s>[INST]last[/INST]"
    ]
    assert extract_new_turns(get_sorted_windows(windows, None)) == [("tool", "")]
    assert [window["over_budget"] for window in get_sorted_windows(windows, 2)] == [
        False,
        True,
    ]
    assert extract_loss_texts(get_sorted_windows(windows, 2)) == [long_text]


def test_empty_input_returns_no_windows(spark):
    assert build_chat_windows(make_conversations_df(spark, [])).collect() == []
