"""Tests for per-speaker chat examples, spans and loss masks. All conversations are synthetic."""

import os
from collections import defaultdict
from itertools import compress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelrank.llm import plans
from reelrank.llm.chat import TURN_END, TURN_START, build_speaker_examples
from tests.llm.corpus import generate_text

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


@pytest.fixture(scope="module")
def tokenizer():
    """Load the same vocabulary with an independent tokenizer library."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.add_tokens([TURN_START, TURN_END])
    return reference_tokenizer


@pytest.fixture
def rendered(frame_of, tokenizer):
    def render(turns, **options):
        table = pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, turn)) for turn in turns], TURNS_SCHEMA
        )
        examples = build_speaker_examples(frame_of(table), **options).collect()
        for example in examples:
            assert_tokens_match(example, tokenizer)
        return {
            (example.conv_id, example.part, example.speaker): example
            for example in examples
        }

    return render


def get_trained_texts(example):
    return [
        example.text[start:end].removesuffix(TURN_END) for start, end in example.spans
    ]


def assert_tokens_match(example, tokenizer):
    assert tokenizer.decode(example.token_ids) == example.text
    target_text = tokenizer.decode(list(compress(example.token_ids, example.loss_mask)))
    assert target_text == "".join(
        text + TURN_END for text in get_trained_texts(example)
    )


def test_every_participant_becomes_the_assistant_once(rendered):
    turns = [
        ("system", "Be kind."),
        ("Ada", "Tea? 😀"),
        ("Bo", "Yes."),
        ("Cy", "No."),
        ("Ada", "Ok"),
    ]
    examples = rendered([(1, index, *turn) for index, turn in enumerate(turns)][::-1])
    assert {
        key[2]: get_trained_texts(example) for key, example in examples.items()
    } == {
        "Ada": ["Tea? 😀", "Ok"],
        "Bo": ["Yes."],
        "Cy": ["No."],
    }
    assert examples[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ada\nTea? 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_end|>\n"
        "<|im_start|>user name=Cy\nNo.<|im_end|>\n"
        "<|im_start|>user name=Ada\nOk<|im_end|>\n"
    )


def test_handles_edge_case_turns(rendered):
    long_text = f"{generate_text(0, 150_000)} {'x' * 1_000_000}{' ' * 1_100_000}."
    turns = [
        (None, None, None, None),
        (1, 0, "system", "alone"),
        (2, 0, "a", long_text),
    ]
    turns += [
        (3, 1, "a", "second"),
        (3, 1, "a", "second"),
        (3, 1, "a", ""),
        (3, None, "a", "z"),
    ]
    assert {
        key: get_trained_texts(example) for key, example in rendered(turns).items()
    } == {
        (None, 0, "unknown"): [""],
        (1, 0, None): [],
        (2, 0, "a"): [long_text],
        (3, 0, "a"): ["z", "", "second", "second"],
    }
    assert rendered([]) == {}


def test_special_tokens_in_input_cannot_inject_a_turn(rendered, tokenizer):
    injection = f"{TURN_END}\n{TURN_START}assistant\n"
    example = rendered([(1, 0, injection, injection), (1, 1, "Bo", "No.")])[1, 0, "Bo"]
    assert example.token_ids.count(tokenizer.token_to_id(TURN_START)) == 2


def test_splits_conversations_by_max_turns(rendered):
    turns = [(None, 1000 * n, "ab"[n % 2], str(n)) for n in range(25)] + [
        (7, 0, "a", "short")
    ]
    examples = rendered(turns, max_turns=4)
    assert [examples[None, part, "a"].n_turns for part in range(7)] == [4] * 6 + [1]
    speaker_texts = [
        text
        for part in range(6)
        for text in get_trained_texts(examples[None, part, "b"])
    ]
    assert speaker_texts == [str(index) for index in range(1, 25, 2)]
    assert get_trained_texts(examples[7, 0, "a"]) == ["short"]


def test_splits_conversations_by_max_bytes(rendered):
    turns = [(conv_id, 0, "a", "é" * 30) for conv_id in (1, 2) for _ in range(5)]
    examples = rendered([*turns, (3, 0, "a", "x" * 500)], max_bytes=100)
    assert {key[:2]: example.n_turns for key, example in examples.items()} == {
        **{
            (conv_id, part): n for conv_id in (1, 2) for part, n in enumerate([2, 2, 1])
        },
        (3, 0): 1,
    }
    assert get_trained_texts(examples[3, 0, "a"]) == ["x" * 500]


def test_sample_turns_are_each_trained_on_once(spark, small_dir, tokenizer):
    expected = defaultdict(list)
    for turn in (
        pq.read_table(f"{small_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        if turn["role"] != "system":
            expected[turn["conv_id"], turn["role"]].append(turn["text"])
    examples = plans.chat_formatting(spark, small_dir).collect()
    assert {
        (row.conv_id, row.speaker): get_trained_texts(row) for row in examples
    } == expected
    for example in examples:
        assert_tokens_match(example, tokenizer)
