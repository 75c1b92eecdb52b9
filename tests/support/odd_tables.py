"""Small input tables covering edge cases. All texts, URLs and corrupt files are synthetic."""

import math
import random
from datetime import datetime, timedelta

from tests.support.pictures import as_bmp, as_png, random_pixels

NAN, INF = math.nan, math.inf
MAX_BIGINT_ID = 2**63 - 1

_random = random.Random(7)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after the start of the two-week test data window."""
    return datetime(2025, 3, 1) + timedelta(hours=hours)


def make_catalog_content(
    name: str, value: str = "1.0", unit: str = "oz", *bullets: str
) -> str:
    """Build a well-formed catalog_content string."""
    bullet_lines = "".join(
        f"Bullet Point {number}: {text}\n" for number, text in enumerate(bullets, 1)
    )
    return f"Item Name: {name}\n{bullet_lines}Value: {value}\nUnit: {unit}\n"


_CONTENTS = [
    None,
    "",
    "no labels at all\n",
    "Item Name: Lastline without a feed",
    make_catalog_content(
        "The Vexo Cup", "12.5 oz", "Fl Oz", "dry tea for the cup", ""
    ).replace("\n", "\r\n"),
    make_catalog_content("ab", "nan", ""),
    make_catalog_content(
        "\u00a0ÉCLAIR\u2003crème\u00a0brûlée ", "1,200", "OZ", "tea tea tea tea"
    ),
    make_catalog_content(
        "Abcdefghijklmnopqrstuvwxyz tea", "1e3", "unknown", "Nutritional Value: 5 g"
    ),
    make_catalog_content(
        "A 🌿🌿 茶葉 ٣", "-2", "Count", "snake_case x y cafe\u0301 dry tea"
    ),
    make_catalog_content("Unknown brand", "inf")
    + make_catalog_content("Second name", "9"),
    *[make_catalog_content("Generic tea", "3", "oz", "dry tea")] * 11,
    make_catalog_content("Generic sand", "1e99"),
    *(
        make_catalog_content(f"Brand{n % 7} cup {n}", f"{n}.5", "oz" if n % 5 else "g")
        for n in range(38)
    ),
]
_LINKS = [
    None,
    "",
    "///",
    "https://a.example/p/one.jpg",
    "https://B.example/mirror/one.jpg/",
    "https://a.example/p/two.jpg?w=500",
    "https://a.example/p/..",
    "https://a.example/p/_hidden.jpg",
    "https://a.example/p/here.jpg",
    "never.jpg",
]
_PRICES = [5.0, 10.0, None, NAN, 0.0, -3.0, INF, 20.0, 100.0, 9000.0]
_PRICES += [round(_random.lognormvariate(2.5, 1), 2) for _ in _CONTENTS]

TRAIN_IDS = [MAX_BIGINT_ID, -4, *range(1, len(_CONTENTS) - 1)]
TEST_IDS = [3, *range(101, 120)]

_TRAIN_ROWS = [
    (sample_id, content, _LINKS[i % len(_LINKS)], _PRICES[(i + 7) % len(_CONTENTS)])
    for i, (sample_id, content) in enumerate(zip(TRAIN_IDS, _CONTENTS))
]
_TEST_CONTENTS = [
    make_catalog_content("Novel cup", "2", "oz"),
    make_catalog_content("Novel cup", "2", "furlong"),
    *_CONTENTS,
]
_TEST_ROWS = [
    (sample_id, text, _LINKS[3]) for sample_id, text in zip(TEST_IDS, _TEST_CONTENTS)
]

_CSV_HEADER = "sample_id,catalog_content,image_link"
_UNESCAPED_QUOTE_LINE = '101,5" nail\\,l'
_CATALOG_FILES = [
    (
        1,
        "train",
        at(1),
        f'{_CSV_HEADER},price\n1,"Item Name: A ""b"", c\r\n",x,4.5\n\n900,,"",\n',
    ),
    (
        2,
        "train",
        at(1),
        f"\ufeff{_CSV_HEADER},price\r\n+900,new,l,1e1\r\n0900,new,l,7\r\n\r\n",
    ),
    (
        3,
        "train",
        at(0),
        f"{_CSV_HEADER},price\n900,old,l,99\n2,a,b\n2,a,b,1,2\nx,a,b,1\n 2,a,b,1\n",
    ),
    (
        4,
        "train",
        at(2),
        f"{_CSV_HEADER},price\n5,a,b,$4.99\n5,a,b,1e999\n5,a,b,nan\n{2**63},a,b,1",
    ),
    (
        5,
        "test",
        at(3),
        f'{_CSV_HEADER}\n{_UNESCAPED_QUOTE_LINE}\n{_UNESCAPED_QUOTE_LINE}\n102,,{_LINKS[3]}\n7,a,"cut\n',
    ),
    (6, "test", at(3), None),
    (7, "test", at(3), _CSV_HEADER),
    (8, "Spare/parts é", at(4), f'{_CSV_HEADER}\n1,a,b\n""\n2,"cut, inside\n3,a,b\n'),
]

PHOTOS = {
    "train/1.jpg": random_pixels(1),
    "train/002.PNG": random_pixels(2, 33, 17),
    "train/3.bmp": random_pixels(3),
    "train/3.png": random_pixels(4),
    "train/5.bmp": random_pixels(5),
    "train/-4.Jpeg": random_pixels(1),
    f"train/{MAX_BIGINT_ID}.gif": random_pixels(6, 6, 6),
    "train/777.jpg": random_pixels(7),
    "test/+101.webp": random_pixels(8),
    "test/3.jpg": random_pixels(9) // 16,
}
_SKIPPED_IMAGE_PATHS = [
    "x1.jpg",
    "5.txt",
    "5.v2.jpg",
    "thumbs/6.jpg",
    f"{2**63}.jpg",
    "6.jpg\n",
]
_IMAGE_FILES = [
    *(
        (path, at(250 if "3.png" in path or "test" in path else 0), encode(pixels))
        for (path, pixels), encode in zip(PHOTOS.items(), [as_bmp, as_png] * 5)
    ),
    ("train/5.png", at(240), as_png(random_pixels(5))[:-1]),
    ("train/7.jpg", at(0), None),
    ("train/8.jpg", at(0), b""),
    ("test/102.jpg", at(0), b"<html>busy</html>"),
    *((f"train/{name}", at(0), b"BM") for name in _SKIPPED_IMAGE_PATHS),
    ("Train/9.jpg", at(0), b"x"),
    ("downloads/here.jpg", at(0), None),
]

_HTTP_RESPONSES = [
    (_LINKS[4], 1, at(0), 429, None),
    (_LINKS[4], 1, at(0), 429, None),
    (_LINKS[4], 1, at(0), 429, b""),
    (_LINKS[4], 2, at(0.5), 200, b"\x7fa longer body"),
    (_LINKS[4], 2, at(0.5), 200, b"\x80"),
    (_LINKS[5], 1, at(23.9), 200, b""),
    (_LINKS[5], 2, at(24), None, None),
    (_LINKS[5], 3, at(24), 200, b"third"),
    (_LINKS[6], 1, at(1), 200, b"dots"),
    (_LINKS[7], 1, at(1), 200, b"hidden"),
    (_LINKS[8], 1, at(1), 200, b"not needed"),
    (_LINKS[9], 1, at(1), 503, b"busy"),
    (_LINKS[9], 4, at(1), 200, b"too late"),
]


def _random_vector() -> list[float]:
    return [_random.random() for _ in range(64)]


_VECTORS = [
    (1, None),
    (2, []),
    (4, _random_vector()[:63]),
    (5, [None, *_random_vector()[1:]]),
    (6, [NAN, *_random_vector()[1:]]),
    (7, [*_random_vector()[1:], -INF]),
    (8, [0.0] * 64),
    (777, _random_vector()),
    *(
        (sample_id, _random_vector())
        for sample_id in [3, MAX_BIGINT_ID, *range(10, 56), *range(101, 110)]
    ),
]

_SCORES = [
    *(
        (
            sample_id,
            learner,
            sample_id % 5,
            _random.uniform(-0.5, 4),
            at(_random.randrange(60)),
        )
        for sample_id in TRAIN_IDS[:-2]
        for learner in "ab"
    ),
    *(
        (sample_id, learner, fold, _random.uniform(-0.5, 4), at(2))
        for sample_id in TEST_IDS[3:-2]
        for learner in "ab"
        for fold in range(5)
    ),
    *[(104, "a", 0, 2.5, at(90))] * 100,
    *(
        (1, "a", fold, pred, at(99))
        for fold, pred in [(0, 2.0), (2, 3.0), (3, 3.0), (7, 9.0)]
    ),
    *((2, "b", 2, pred, at(99)) for pred in (None, NAN, INF, -INF)),
    (2, "A", 1, 1.0, at(99)),
    (TRAIN_IDS[-1], "a", 1, 1.0, at(1)),
    (101, "a", 1, -2.0, at(1)),
    (102, "a", 1, 1.0, at(1)),
    (102, "b", 4, 2.0, at(1)),
    (777, "a", 1, 1.0, at(1)),
]

_UPLOAD_LINES = [
    *(
        (submission_id, sample_id, 12.0)
        for submission_id in (1, 2, 4)
        for sample_id in TRAIN_IDS
    ),
    *((3, sample_id, _random.uniform(1, 50)) for sample_id in TRAIN_IDS),
    (4, 1, 12.0),
    *((5, sample_id, 1.0) for sample_id in TEST_IDS),
    *((6, None, price) for price in (None, NAN, INF, 0.0, -1.0)),
    *((6, sample_id, 1.0) for sample_id in (101, 101, 777, 777)),
    (99, 1, 1.0),
]
_UPLOADS = ["train", "train", "train", "train", "other", "test", "test"]

FILTERS = [
    (filter_id, _random.uniform(-1, 1), [_random.gauss(0, 1) for _ in range(27)])
    for filter_id in (5, 1, 3)
]

EDGE_CASE_TABLES = {
    "train_products": _TRAIN_ROWS,
    "test_products": _TEST_ROWS,
    "catalog_files": _CATALOG_FILES,
    "image_files": _IMAGE_FILES,
    "host_replies": _HTTP_RESPONSES,
    "image_vectors": _VECTORS,
    "model_scores": _SCORES,
    "submissions": [
        (n, f"team {n % 2}", split, at(9 - n)) for n, split in enumerate(_UPLOADS, 1)
    ],
    "submission_lines": _UPLOAD_LINES,
    "stop_words": [("the",), ("for",)],
    "encoder_weights": FILTERS,
}
