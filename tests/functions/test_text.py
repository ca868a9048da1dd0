from random import Random

from streetledger.functions import text


def test_title_case_words_capitalizes_after_punctuation_but_not_apostrophes_or_digits(
    evaluate,
):
    expected = {
        "O'ALDEY": "O'aldey",
        "63RD": "63rd",
        "(THE)ELV-ON-SEA": "(The)Elv-On-Sea",
        " éCOLE\tDU  ÉTÉ ": " École\tDu  Été ",
        "a=b": "A=b",
        "": "",
        None: None,
        **{f"a{separator}bC": f"A{separator}Bc" for separator in text.WORD_SEPARATORS},
    }
    assert evaluate(text.title_case_words, "string", expected) == expected


def test_title_case_letters_matches_python_str_title(evaluate):
    rng = Random(0)
    samples = {
        "".join(rng.choices("aBcéÉ1' -\\$", k=rng.randrange(8))) for _ in range(500)
    }
    assert evaluate(text.title_case_letters, "string", samples) == {
        sample: sample.title() for sample in samples
    }


def test_address_normalization_uppercases_and_removes_extra_spaces(evaluate):
    expected = {
        "  1  n   élm St ": "1 N ÉLM ST",
        "1\tA": "1\tA",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(text.normal_address, "string", expected) == expected
