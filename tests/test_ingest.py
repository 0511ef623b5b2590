"""Reading, validating and loading landed feed rows."""

import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal

from bankwatch.operators import facts
from bankwatch.sources import feed_files, terminals, transactions
from tests.conftest import rows

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
LINES = ["0001;2021-03-02 10:00:00;1046,40;C1;PAYMENT;SUCCESS;T1",
         "0002;2021-03-02 10:05:00;500;C1;PAYMENT;REJECT;T1",
         "0003;2021-03-02 10:06:00;oops;C1;PAYMENT;REJECT;T1"]


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_by_header_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    write(folder, "transactions_02032021.txt", "\n".join([HEADER, *LINES]) + "\n")
    # Same content with the columns in another order.
    order = [6, 0, 2, 1, 3, 5, 4]
    cols = HEADER.split(";")
    reordered = [";".join(cols[i] for i in order)] + [
        ";".join(line.split(";")[i] for i in order) for line in LINES]
    write(folder, "transactions_03032021.txt", "\n".join(reordered) + "\n")
    raw = transactions.read_transaction_files(spark, folder)
    accepted = transactions.ingest_transaction_lines(raw)
    got = rows(accepted.select("trans_id", "amt", "update_dt"))
    assert got == [("0001", Decimal("1046.40"), dt.date(2021, 3, 2)),
                   ("0001", Decimal("1046.40"), dt.date(2021, 3, 3)),
                   ("0002", Decimal("500.00"), dt.date(2021, 3, 2)),
                   ("0002", Decimal("500.00"), dt.date(2021, 3, 3))]
    bad = transactions.quarantine_transaction_lines(raw)
    assert rows(bad.select("transaction_id", "amount", "reason")) == [
        ("0003", "oops", "bad_amount"), ("0003", "oops", "bad_amount")]
    fact = facts.load_transactions_fact(accepted)
    assert rows(fact.select("trans_id", "update_dt")) == [
        ("0001", dt.date(2021, 3, 2)), ("0002", dt.date(2021, 3, 2))]


def test_check_order_and_first_load_wins(spark):
    raw = spark.createDataFrame([
        (None, "2021-03-02 10:00:00", "1", "C", "P", "S", "T", "transactions_02032021.txt"),
        ("x" * 21, "2021-03-02 10:00:00", "1", "C", "P", "S", "T", "transactions_02032021.txt"),
        ("5", "2021-02-30 10:00:00", "1", "C", "P", "S", "T", "transactions_02032021.txt"),
        ("6", "2021-03-02 10:00:00", "", "C", "P", "S", "T", "transactions_02032021.txt"),
        ("7", "2021-03-02 10:00:00", "1", "C", "P", "S", "T" * 21, "transactions_02032021.txt"),
        ("8", "2021-03-02 10:00:00", "2,5", " C 1 ", "P", "S", "T", "transactions_02032021.txt"),
        ("8", "2021-03-02 09:00:00", "9", "C", "P", "S", "T", "transactions_02032021.txt"),
        ("8", "2021-03-01 09:00:00", "1", "C", "P", "S", "T", "transactions_03032021.txt"),
    ], ",".join(f"{c} string" for c in transactions.RAW_COLUMNS + ["file_name"]).replace(",", ", "))
    checked = transactions.check_transaction_lines(raw)
    assert [r["reason"] for r in checked.collect()] == [
        "missing_id", "long_id", "bad_date", "bad_amount", "too_long", None, None, None]
    fact = facts.load_transactions_fact(transactions.accepted_transaction_lines(checked))
    (row,) = fact.collect()
    assert row["trans_date"] == dt.datetime(2021, 3, 2, 9, 0) and row["amt"] == Decimal("9.00")
    assert row["update_dt"] == dt.date(2021, 3, 2)


def test_blacklist_first_entry(spark):
    ingested = spark.createDataFrame([
        ("P1", None, dt.date(2021, 3, 1)), ("P1", dt.date(2021, 2, 20), dt.date(2021, 3, 1)),
        ("P1", dt.date(2021, 2, 10), dt.date(2021, 3, 2)), ("P2", None, dt.date(2021, 3, 2)),
        ("P2", None, dt.date(2021, 3, 2))], "passport_num string, entry_dt date, file_dt date")
    assert rows(facts.load_blacklist_fact(ingested)) == [
        ("P1", dt.date(2021, 2, 20)), ("P2", None)]
    stored = spark.createDataFrame([("P1", dt.date(2021, 1, 1))], "passport_num string, entry_dt date")
    assert rows(facts.append_blacklist(stored, ingested)) == [("P2", None)]


def test_terminal_file_failures(spark):
    ddl = ("terminal_id string, terminal_type string, terminal_city string, "
           "terminal_address string, file_name string")
    raw = spark.createDataFrame([
        ("A1", "ATM", "X", "a", "terminals_01032021.xlsx"),
        ("A1", "ATM", "X", "a", "terminals_01032021.xlsx"),
        ("A1", "ATM", "X", "a", "terminals_02032021.xlsx"),
        ("A1", "ATM", "Y", "a", "terminals_02032021.xlsx"),
        ("A12345678901", "ATM", "X", "a", "terminals_03032021.xlsx"),
        (None, "ATM", "X", "a", "terminals_04032021.xlsx"),
    ], ddl)
    good, failures = terminals.check_terminal_files(raw)
    assert rows(good.select("terminal_id", "snapshot_dt")) == [("A1", dt.date(2021, 3, 1))]
    assert rows(failures.select("file_name", "reason")) == [
        ("terminals_02032021.xlsx", "conflicting_rows"),
        ("terminals_03032021.xlsx", "over_width"),
        ("terminals_04032021.xlsx", "null_terminal_id")]


def test_next_pending_orders_by_date(spark):
    listing = spark.createDataFrame(
        [("transactions_31032021.txt",), ("transactions_01042021.txt",),
         ("transactions_29032021.txt",), ("Transactions_30032021.txt",)], "file_name string")
    files = feed_files.feed_file_dates(listing)
    marks = spark.createDataFrame([("transactions", dt.date(2021, 3, 30))],
                                  "feed string, max_update_dt date")
    (row,) = feed_files.next_pending_batch(files, marks).collect()
    assert row["file_name"] == "transactions_31032021.txt"
    later = spark.createDataFrame([("transactions", dt.date(2021, 4, 1))],
                                  "feed string, max_update_dt date")
    assert feed_files.next_pending_batch(files, later).count() == 0


def _workbook(path):
    # A workbook with Cyrillic shared strings, an inline string, a skipped cell
    # and a serial date, written by hand for the test.
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="S" sheetId="1" r:id="rIdX"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships"><Relationship Id="rIdX" Type="ws" '
                    'Target="worksheets/data.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>date</t></si>'
                    '<si><t>passport</t></si><si><t>Новоречинск</t></si>'
                    '<si><r><t>12</t></r><r><t>34 567890</t></r></si></sst>')
        zf.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                    '<c r="C1" t="inlineStr"><is><t>city</t></is></c></row>'
                    '<row r="2"><c r="A2" s="1"><v>45352</v></c><c r="B2" t="s"><v>3</v></c>'
                    '<c r="C2" t="s"><v>2</v></c></row>'
                    '<row r="3"><c r="B3" t="inlineStr"><is><t>9999 000000</t></is></c></row>'
                    '</sheetData></worksheet>')


def test_lines_are_read_once_for_headers_and_once_for_rows(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = [("f.txt", line) for line in [HEADER, *LINES]]
    lines = spark.createDataFrame(texts, "file_name string, value string").mapInPandas(counted, "file_name string, value string")
    assert len(transactions.parse_transaction_text(lines).collect()) == len(LINES)
    assert read.value == 2 * len(texts)
