"""A small dataset of edge cases. All posts, handles and corrupt records are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from tagpulse.sources import dataset
from tests.support import timestamp_at, payload

_LATEST_EVENT_TIME = timestamp_at(days=4, hours=10, seconds=95)
_MANY_TAGS_TEXT = " ".join(f"#w{i}" for i in range(37))

_TEXTS = [
    None,
    "",
    " ",
    "#",
    "#x #42 #green_tea ##tea #tea#jazz a#bc (#jazz) #tea!",
    " #Tea  and #TEA with milk Milk",
    "#tea\t#jazz #tea\n #rain\r #rain\N{NO-BREAK SPACE}#sun",
    "#café #cafe\N{COMBINING ACUTE ACCENT} #ΟΔΟΣ #İz #\N{KELVIN SIGN}elvin #日本語 #😀😀 #１２",
    '#AI "quoted" back\\slash #BigData #ai',
    "#AI, #BigData. #spark #Kafka 😀 words about data",
    "123",
    "true",
    '{"looks": "like #json too"}',
    _MANY_TAGS_TEXT,
]

_TIMED_TEXTS = [
    *(
        (text, timestamp_at(hours=i * 5, seconds=i * 7))
        for i, text in enumerate(_TEXTS)
    ),
    *((text, None) for text in ("#untimed #tea", "#only_untimed")),
    ("#epoch #tea", datetime(1970, 1, 1)),
    ("#before_epoch #tea", datetime(1969, 12, 31, 23, 59, 58, 500000)),
    ("#ancient", datetime(1500, 3, 1, 12, 0, 10)),
    # Falls in a daylight saving gap in the test session's time zone.
    ("#clock_change", datetime(2023, 10, 1, 2, 30)),
    # More tied tags than fit in any top-k list.
    (
        " ".join(f"#tie{i:02}" for i in range(14)),
        timestamp_at(days=3, hours=23, minutes=59, seconds=59),
    ),
    *[("#tea #jazz #rain #sun #wind", timestamp_at(days=4, hours=1))] * 6,
    *[("#tea #jazz", timestamp_at(days=4, hours=2, seconds=30))] * 17,
    *[("#tea", _LATEST_EVENT_TIME - timedelta(days=days)) for days in (1, 2, 3)],
    *[
        ("#spark #bigdata", _LATEST_EVENT_TIME - timedelta(seconds=seconds))
        for seconds in (1, 5, 20, 50, 55, 65, 95, 96, 125)
    ],
    ("#jazz #newcomer", _LATEST_EVENT_TIME - timedelta(seconds=60)),
    ("the newest post has no tag", _LATEST_EVENT_TIME),
]

_AUTHORS = ["ann", "Ann", None, "", "bo", "åsa", "😀", "￮"]
_POSTS = [
    (post_id, _AUTHORS[post_id % 8], text, event_time)
    for post_id, (text, event_time) in enumerate(_TIMED_TEXTS)
]

_BAD_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"plain #Text with #tags",
    b'["ann", "in an #array here", "2024-01-01 00:00:00"]',
    b'[{"text": "#object in array"}]',
    b'{"user": "ann", "text": "cut #off here',
    b'{"text": "bad #bytes \xe3\x82 #after too"}',
    b'{"text": "#trailing junk"} x',
    b"{'text': '#single quotes'}",
    b'{"user": 7, "text": ["a #list here"], "timestamp": 1704067200}',
    b'{"via": {"text": "by #nested app"}, "timestamp": "2024-02-30 00:00:00", "text": "\\u0023escaped #tea"}',
    b' {"text":"#tea #jazz","timestamp":"2024-01-01T00:00:00Z"}\n',
]

_DELAYS = [timedelta(seconds=seconds) for seconds in (0, 4.999, 5, 60, 60.001, 120, -3)]

_ARRIVALS = [
    *((timestamp_at(minutes=i), body) for i, body in enumerate(_BAD_PAYLOADS)),
    *(
        (
            max(event_time or timestamp_at(), timestamp_at())
            + _DELAYS[post_id % len(_DELAYS)],
            payload(text, event_time, author),
        )
        for post_id, author, text, event_time in _POSTS
    ),
    # Duplicate payloads separated by gaps of just under, exactly and just over one hour.
    *(
        (timestamp_at(days=2, seconds=seconds), payload("#pause", timestamp_at(days=2)))
        for seconds in (0, 3599.999, 7199.999, 10800)
    ),
]

_RECORDS = [
    "user,text,timestamp",
    "ann,#AI and #BigData,2024-01-01 10:00:00",
    "ann,#AI and #BigData,2024-01-01 10:00:00",
    '"bo","#tea, ""quoted"" #jazz","2024-02-29 23:59:59"',
    'cy,"two\nlines #tea\r\n #rain",2023-02-29 00:00:00',
    " di , #tea \\ ,2024-01-01 10:00:00 ",
    "#first,# #ai,0000-01-01 00:00:00",
    "",
    " ",
    ",,",
    '"","",""',
    "short",
    "short,#two fields",
    "long,#four fields,2024-01-01 24:00:00,#surplus",
    'cut,"#off here',
    'stray,qu"ote #tea,2024-01-01 10:00:00',
    'after,"quote"d #tea,2024-01-01 10:00:00',
]


def _make_window_row(word: str, start: datetime, count: int) -> tuple:
    return (
        word,
        start,
        start + timedelta(minutes=1),
        count,
        start + timedelta(minutes=2),
    )


EDGE_CASE_ROWS = {
    dataset.POSTS: _POSTS + _POSTS[4:9],
    dataset.TOPIC_MESSAGES: [
        (i % 5, 900 + 3 * i, *arrival) for i, arrival in enumerate(_ARRIVALS)
    ],
    dataset.HANDOVER_MESSAGES: [
        (i % 3, 50 + 2 * i, *arrival) for i, arrival in enumerate(_ARRIVALS)
    ],
    # The last archived offset matches a message in partition 0, falls in a gap in 1, and is missing for 2.
    dataset.ARCHIVE_OFFSETS: [
        (0, 110, timestamp_at()),
        (0, 62, timestamp_at()),
        (1, 125, timestamp_at(5)),
    ],
    dataset.CSV_RECORDS: [(1, i, record) for i, record in enumerate(_RECORDS)]
    + [(2, 0, _RECORDS[0])],
    dataset.SENTIMENT_LABELS: [
        (5, "positive"),
        (5, None),
        (8, "negative"),
        (9, "neutral"),
        (9, "positive"),
        (999, "x"),
    ],
    dataset.STORED_TRENDS: [
        ("#tea", 7, timestamp_at(days=7)),
        ("#Tea", 2, None),
        ("#JAZZ", 3, timestamp_at(1)),
        ("#\N{KELVIN SIGN}afka", 3, timestamp_at(days=3)),
        ("#on_the_limit", 5_000_000_000, timestamp_at()),
        ("#zero", 0, timestamp_at(days=6)),
    ],
    dataset.STORED_HOURS: [
        (1, "#tea", 4, timestamp_at(days=9)),
        (23, "#tea", 5, timestamp_at()),
        (1, "#jazz", 1, timestamp_at()),
        (5, "#x1", 0, timestamp_at()),
    ],
    dataset.STORED_PAIRS: [
        ("#jazz", "#tea", 4, timestamp_at()),
        ("#Tea", "#jazz", 4, timestamp_at()),
        ("#never", "#seen", 9, timestamp_at(days=30)),
    ],
    dataset.STORED_WINDOWS: [
        _make_window_row("#tea", timestamp_at(days=4, hours=1), 99),
        _make_window_row("#tea", timestamp_at(days=4, hours=1, seconds=30), 3),
        _make_window_row("#tea", timestamp_at(days=4, hours=1, minutes=59), 16),
        _make_window_row(
            "#half", timestamp_at(days=4, hours=1, minutes=59, seconds=30), 0
        ),
        _make_window_row("#old", datetime(1969, 12, 31, 23, 58), 2),
        _make_window_row("#edge", timestamp_at(days=4, hours=2), 1),
        *(
            _make_window_row(word, timestamp_at(days=4, hours=2, seconds=30), 17)
            for word in ("#tea", "#half", "#new")
        ),
    ],
}
