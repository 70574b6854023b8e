"""Speakers and paths of chats; all chat turns are made up for the test."""

from itertools import product

import numpy as np

from logtide.llm import chat


def test_words_before_a_colon_stay_unless_they_name_a_speaker():
    assert chat.parse_transcript("User: May I?\nAssistant: Wait.\nUser: Why?\n\nWarning: do not go there")[-1][1].endswith(
        "Warning: do not go there")
    assert chat.parse_transcript("Warning: do not go there")[0][1] == "Warning: do not go there"
    text = "User: How?\nAssistant: Like this.\nNote: stir.\nNote: wait.\nUser: Thanks"
    assert "".join(words for _, words in chat.parse_transcript(text)).count("Note: ") == 2


def test_repeated_names_become_speakers():
    turns = chat.parse_transcript("Alice: Hello, are you there?\nBob: Yes.\nAlice: Can you help?\nBob: Of course I can.")
    assert turns == [("user", "Hello, are you there?"), ("assistant", "Yes."),
                     ("user", "Can you help?"), ("assistant", "Of course I can.")]
    turns = chat.parse_transcript("User: Hello?\nClara: Hello.\nUser: Ready?\nClara: Yes.")
    assert [role for role, _ in turns] == ["user", "assistant"] * 2 and turns[1][1] == "Hello."


def test_path_is_the_best_of_all():
    pick = np.random.default_rng(4)
    for size in (1, 2, 3, 5):
        seen = np.log(pick.random((size, 6)))
        def score(path):
            return (chat._START[path[0]] + sum(seen[i, s] for i, s in enumerate(path))
                    + sum(chat._MOVES[a, b] for a, b in zip(path, path[1:])))
        assert tuple(chat.likeliest_path(seen)) == max(product(range(6), repeat=size), key=score)
