import random

from batchmart.llm.suffixes import suffix_array


def test_order_equals_sorting_all_suffixes():
    rng = random.Random(1)
    texts = [b"", b"a", b"mississippi", b"graindraining", b"aaaaaaa", b"abababab", bytes(range(255, 0, -1))]
    texts += [bytes(rng.choices(range(rng.choice([2, 3, 200])), k=rng.randint(1, 60))) for _ in range(1500)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda start: text[start:])
