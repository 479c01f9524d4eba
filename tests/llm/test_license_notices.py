"""License notices against a plain search, and between related licenses."""

import random

from pathpulse.llm.license_scan import NOTICE_SHARE, NOTICES, PHRASES, Scanner, order_templates, words_of

FILLER = " ".join(f"w{i}" for i in range(60))


def scanner(notices=NOTICES):
    return Scanner(order_templates(PHRASES, notices, NOTICE_SHARE, {}))


def labels(text, notices=NOTICES):
    return set(scanner(notices).scan(list(filter(None, words_of(text))))[1])


def test_each_notice_gets_its_own_label_alone():
    for text, label in NOTICES.items():
        assert labels(text) == labels(f"{FILLER} {text} {FILLER}") == {label}
    assert labels("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                  "International License.") == {"cc-by-nc-sa"}


def test_notices_next_to_each_other_are_all_found():
    texts = {label: text for text, label in NOTICES.items()}
    assert labels(f"{texts['gpl']} {texts['lgpl']} {texts['mit']}") == {"gpl", "lgpl", "mit"}
    assert labels(" ".join([texts["lgpl"]] * 40)) == {"lgpl"}


def test_scattered_words_are_no_notice():
    text = next(text for text, label in NOTICES.items() if label == "bsd")
    assert labels(" x y z ".join(text.split())) == set()


def test_a_template_may_be_long():
    # A made-up license of 900 words, every tenth of them changed in the text.
    words = [f"term{i}" for i in range(900)]
    text = " ".join("changed" if i % 10 == 0 else word for i, word in enumerate(words))
    assert labels(f"{FILLER} {text}", {" ".join(words): "long"}) == {"long"}
    assert labels(" ".join(words[:600]), {" ".join(words): "long"}) == set()


def test_no_stretch_is_missed():
    rand = random.Random(3)
    pool = sorted({word for text in NOTICES for word in text.split()})
    found = scanner()
    for _ in range(60):
        words = []
        while len(words) < 300:  # made-up text: damaged notices between single words of them
            notice = rand.choice(list(NOTICES)).split()
            words += [rand.choice(pool) if rand.random() < 0.15 else word for word in notice] + rand.choices(pool, k=rand.randrange(30))
        words = [word.encode() for word in words]
        fits = {}
        for template, begin in found.blocks(words):
            if template.phrase is None:
                for _, count, end, _, _ in found.fits(template, words, begin):
                    fits[template.words, end] = max(count, fits.get((template.words, end), 0))
        expected = {}
        for template in found.templates:
            for end in range(1, len(words) + 1):
                count = len(set(words[max(0, end - template.width):end]) & set(template.words))
                if template.phrase is None and count >= template.needed:
                    expected[template.words, end] = count
        assert fits == expected
