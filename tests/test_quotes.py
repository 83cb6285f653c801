"""Tests for decoding, validating, encoding and generating quotes. The malformed payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_rows_equal,
    at,
    create_df,
    messages,
    make_quote_payload,
    rows_of,
    run_sql,
)
from tickloom import schemas
from tickloom.operators import charts, quotes
from tickloom.plans import quotes as plans
from tickloom.sources import quote_loads
from tickloom.sources.folders import Folder

TIME = '"LastTradeDateTime":"2024-01-01T09:30Z"'

# Each case is (payload, price used for averaging, reason it is rejected for storage).
CASES = [
    (make_quote_payload("A", "12.50"), 12.5, None),
    (make_quote_payload("A", 75, "2024-01-01T09:30Z"), 75.0, None),
    (make_quote_payload("O'X", " 1e2 "), 100.0, None),
    (make_quote_payload(" ", "\t-.5\n"), -0.5, None),
    (make_quote_payload("}]", "0"), 0.0, None),
    (
        f' \n[ {{"StockSymbol":"A","LastTradePrice":2,{TIME}}} , 5, [null] ]\r\n'.encode(),
        2.0,
        None,
    ),
    (
        f'[{{"More":{{"LastTradePrice":9}},"StockSymbol":"A","LastTradePrice":3,{TIME}}}]'.encode(),
        3.0,
        None,
    ),
    (
        b'[{"StockSymbol":"A","LastTradePrice":1},{"StockSymbol":"B","LastTradePrice":2}]',
        1.0,
        "bad_time",
    ),
    (make_quote_payload("A", 1, "2024-02-30T10:00Z"), 1.0, "bad_time"),
    (make_quote_payload("A", 1, "2024-01-01T24:00:00Z"), 1.0, "bad_time"),
    (make_quote_payload("A", 1, "2024-01-01T09:30:00.5Z"), 1.0, "bad_time"),
    (make_quote_payload("A", 1, "2024-01-01T09:30Z\n"), 1.0, "bad_time"),
    (make_quote_payload(None, 5), 5.0, "missing_symbol"),
    (make_quote_payload("", 5, None), 5.0, "missing_symbol"),
    *(
        (make_quote_payload("A", text), None, "bad_price")
        for text in ("1,234.50", "NaN", "1e999", "1.5d", "0x10", "", True, None)
    ),
    (b'[{"stocksymbol":"A","lasttradeprice":1}]', None, "bad_price"),
    *(
        (text, None, "bad_envelope")
        for text in (None, b"", b"[]", b"[null]", b"not json", b"[[{}]]")
    ),
    (b'{"StockSymbol":"A","LastTradePrice":1}', None, "bad_envelope"),
    (b"[{'StockSymbol':'A','LastTradePrice':1}]", None, "bad_envelope"),
    (b'[{"LastTradePrice":NaN}]', None, "bad_envelope"),
    (b'[{"LastTradePrice":1,}]', None, "bad_envelope"),
    (b'[{"LastTradePrice":1}] and more', None, "bad_envelope"),
    (b'[{"LastTradePrice":1}][{"LastTradePrice":1}]', None, "bad_envelope"),
    (b'[{"LastTradePrice":1}],[{"LastTradePrice":1}]', None, "bad_envelope"),
    (b'[{"LastTradePrice":1},{"cut":', None, "bad_envelope"),
    (b"\xef\xbb\xbf" + make_quote_payload("A", 1), None, "bad_envelope"),
    (b"\xff", None, "bad_encoding"),
    (b'[{"StockSymbol":"\xc3","LastTradePrice":1}]', None, "bad_encoding"),
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def strict_loads(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            payload.decode(),
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def corrupt_payload(payload, count):
    """Yield variants of a payload with up to two bytes randomly deleted, inserted or replaced."""
    rng = random.Random(7)
    insertions = [b"", *(bytes([byte]) for byte in b'[]{}",:\\ 0.e-\t\xff')]
    for _ in range(count):
        mutated = bytearray(payload)
        for _ in range(rng.randint(0, 2)):
            offset = rng.randrange(len(mutated) + 1)
            mutated[offset : offset + rng.randint(0, 1)] = rng.choice(insertions)
        yield bytes(mutated)


def test_rejection_reason_is_first_failed_check(spark):
    checked_df = quotes.check(
        messages(spark, [case[0] for case in CASES]), for_storage=True
    )
    assert_rows_equal(
        checked_df.select("seq", "price", "reason"),
        [(seq, *case[1:]) for seq, case in enumerate(CASES)],
    )


def test_averaging_requires_only_valid_price(spark):
    checked_df = quotes.check(messages(spark, [case[0] for case in CASES]))
    accepted_seqs = [seq for seq, case in enumerate(CASES) if case[1] is not None]
    assert_rows_equal(
        quotes.get_accepted_ticks(checked_df).select("seq"),
        [(seq,) for seq in accepted_seqs],
    )
    expected_rejects = [
        (seq, case[0]) for seq, case in enumerate(CASES) if seq not in accepted_seqs
    ]
    assert_rows_equal(
        quotes.get_rejected_messages(checked_df).select("seq", "payload"),
        expected_rejects,
    )


def test_both_timestamp_formats_are_parsed_as_utc(spark):
    timestamps = ["2024-03-26T14:00Z", "2024-03-26T14:00:00Z", "2024-03-26T14:00:02Z"]
    ticks_df = quotes.to_ticks(
        messages(spark, [make_quote_payload("A", 1, text) for text in timestamps])
    )
    assert_rows_equal(
        ticks_df.select("seq", "trade_time"), [(0, START), (1, START), (2, at(2))]
    )


@pytest.mark.parametrize(
    "other", ["", '"Index":{"ID":7.0,"x":["]"]}, ', '"Note":"\\"ID\\": 1.0",']
)
def test_unquoted_values_preserve_raw_text(spark, other):
    values = [
        "75",
        "1.50",
        "1e2",
        "-0",
        "1E+400",
        "12345678901234567890.5",
        "true",
        '{"a": [1.0, "}"]}',
        "[ ]",
    ]
    decoded_df = quotes.decode(
        messages(spark, [f'[{{{other}"ID" : {value}}}]'.encode() for value in values])
    )
    assert_rows_equal(decoded_df.select("seq", "provider_id"), enumerate(values))


def test_decoding_corrupted_quotes_matches_strict_parser(spark):
    payloads = [
        *corrupt_payload(b'[{"StockSymbol":"A\\u00e9b","ID":10.50}]', 4000),
        *corrupt_payload(b'[{"ID": "7", "x": [1, {}], "StockSymbol": "A"}, 2]', 4000),
    ]
    expected = []
    for seq, payload in enumerate(payloads):
        parsed = strict_loads(payload)
        is_valid = (
            isinstance(parsed, list) and bool(parsed) and isinstance(parsed[0], dict)
        )
        expected.append(
            (
                seq,
                is_valid,
                *(
                    parsed[0].get(name) if is_valid else None
                    for name in ("StockSymbol", "ID")
                ),
            )
        )
    decoded_df = quotes.decode(messages(spark, payloads), ["symbol", "provider_id"])
    assert_rows_equal(
        decoded_df.select("seq", "envelope_ok", "symbol", "provider_id"), expected
    )


def test_decoding_corrupted_averages_matches_strict_parser(spark):
    payloads = list(
        corrupt_payload(b'{"timestamp": 1711.5, "symbol": "A", "average": 20}', 6000)
    )
    expected = []
    for seq, payload in enumerate(payloads):
        parsed = strict_loads(payload)
        numbers = (
            [parsed.get(name) for name in ("timestamp", "average")]
            if isinstance(parsed, dict)
            else [None]
        )
        if all(
            isinstance(number, RawJsonNumber) and abs(float(number)) < float("inf")
            for number in numbers
        ):
            expected.append((seq, parsed.get("symbol"), *map(float, numbers)))
    assert_rows_equal(
        charts.to_points(messages(spark, payloads)).select("seq", "symbol", "x", "y"),
        expected,
    )


def test_raw_text_is_preserved_regardless_of_field_position(spark):
    nested_json = "[ " * 50 + '{"a": "]}", "b": 1.0e0}' + " ]" * 50
    cases = {
        '[{"x":[[[[[[[1]]]]]]],"LastTradePrice": 1.50}]': "1.50",
        '[{"LastTradePrice": 1.50},{"LastTradePrice": "1.5"}]': "1.50",
        '[{"LastTrade\\u0050rice": 1.50}]': "1.50",
        '[{"x\\"LastTradePrice": "1.5", "LastTradePrice": 1.50}]': "1.50",
        '[{"x": {"LastTradePrice": "1.5"}, "é": "🙂", "LastTradePrice" :\t1.50 , "y": 2}]': "1.50",
        '[{"x": [], "LastTradePrice": "1\\u002e50"}]': "1.50",
        f'[{{"x": {nested_json}, "LastTradePrice": {nested_json} }}]': nested_json,
    }
    decoded_df = quotes.decode(
        messages(spark, [payload.encode() for payload in cases]), ["price_text"]
    )
    assert_rows_equal(decoded_df.select("seq", "price_text"), enumerate(cases.values()))


def test_only_unambiguous_prices_are_repaired(spark):
    raw_prices = ["1,234.50", " $5 ", "€1,000,000", "12,50", "1,23,456", "-", "12.5"]
    raw_prices += [
        "0,500",
        "€1.234",
        "€1,234",
        "-1,234.50",
        "$-7",
        "$1,234",
        "€1.23",
        "--1,000",
    ]
    repaired_df = quotes.repair_prices(
        messages(spark, [make_quote_payload("A", text) for text in raw_prices])
    )
    expected = [
        (0, 1234.5),
        (1, 5.0),
        (2, 1e6),
        (10, -1234.5),
        (11, -7.0),
        (12, 1234.0),
        (13, 1.23),
    ]
    assert_rows_equal(repaired_df.select("seq", "price"), expected)


def test_encoding_round_trips(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        "SELECT source_partition, seq, symbol, price, strftime(trade_time, '%Y-%m-%dT%H:%M:%SZ') "
        "FROM ticks WHERE isfinite(price)",
    )
    result_df = plans.encode_quotes(spark, odd_dir)
    assert_rows_equal(result_df.drop("payload"), expected)
    for payload, symbol, price, time_text in rows_of(
        result_df, "payload", "symbol", "price", "time_text"
    ):
        assert json.loads(payload) == [
            {
                "StockSymbol": symbol,
                "LastTradePrice": price,
                "LastTradeDateTime": time_text,
            }
        ]


def test_encoding_preserves_full_price_precision(spark):
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e21, 2e-3]
    ticks_df = create_df(
        spark,
        [(0, seq, START, "A", price, at(0.999)) for seq, price in enumerate(prices)],
        schemas.TICK_SCHEMA,
    )
    decoded_rows = rows_of(
        quotes.to_ticks(quotes.encode(ticks_df)), "seq", "price", "trade_time"
    )
    assert decoded_rows == [(seq, price, START) for seq, price in enumerate(prices)]


def test_generated_feed_assigns_symbols_round_robin_in_code_point_order(
    spark, odd_dir, tiny_slices
):
    stored_symbols = [
        symbol
        for (symbol,) in rows_of(
            run_sql(odd_dir, "SELECT stock_symbol FROM tick_history")
        )
    ]
    symbols = sorted(set(stored_symbols))
    rows = plans.generate_test_quotes(spark, odd_dir).toArrow().to_pylist()
    assert sorted(row["seq"] for row in rows) == list(range(len(stored_symbols)))
    for row in rows:
        arrival_ts = datetime.fromtimestamp(
            plans.TEST_FEED_START.timestamp() + row["seq"] / 2, UTC
        )
        symbol, time_text = (
            symbols[row["seq"] % len(symbols)],
            f"{arrival_ts:%Y-%m-%dT%H:%MZ}",
        )
        assert (row["symbol"], row["arrival_ts"], row["time_text"]) == (
            symbol,
            arrival_ts,
            time_text,
        )
        assert json.loads(row["payload"]) == json.loads(
            make_quote_payload(symbol, row["price"], time_text)
        )


def test_generated_prices_cover_full_range_and_depend_on_seed(spark):
    symbols_df = create_df(spark, [("AAA",), ("BBB",)], "symbol string")

    def get_price_stats(seed):
        ticks_df = quotes.to_ticks(
            quotes.generate_test_feed(symbols_df, 10_000, seed, START)
        )
        return tuple(
            ticks_df.agg(
                F.min("price"),
                F.max("price"),
                F.count_distinct("price"),
                F.sum("price"),
            ).first()
        )

    assert get_price_stats(42) == (30, 120, 91, 747_130)
    assert get_price_stats(43) != get_price_stats(42)


def test_strict_load_fails_after_quarantining(spark, tmp_path):
    messages_df = messages(spark, [make_quote_payload("A", 1), b"[]"])
    with pytest.raises(
        quotes.RejectedQuoteError, match="bad_envelope in partition 0 at offset 1"
    ):
        quote_loads.load_tick_log(
            messages_df, f"{tmp_path}/log", f"{tmp_path}/bad", "first", strict=True
        )
    assert Folder(spark, f"{tmp_path}/bad").read(schemas.REJECT_SCHEMA).count() == 1
    assert not Folder(spark, f"{tmp_path}/log").exists()
    with pytest.raises(quotes.RejectedQuoteError):
        quote_loads.quarantine_unstorable(
            messages_df, f"{tmp_path}/unstorable", "first", strict=True
        )


def test_load_is_idempotent(spark, tmp_path):
    messages_df = messages(
        spark, [make_quote_payload("A", 1), make_quote_payload("A", 1), b"[]"]
    )
    for _ in range(2):
        tick_log_df = quote_loads.load_tick_log(
            messages_df, f"{tmp_path}/log", f"{tmp_path}/bad", "first"
        )
    assert_rows_equal(tick_log_df.select("seq", "price"), [(0, 1.0), (1, 1.0)])
    assert Folder(spark, f"{tmp_path}/bad").read(schemas.REJECT_SCHEMA).count() == 1
