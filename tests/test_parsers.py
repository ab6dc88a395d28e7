"""Line parsers on small built inputs, including malformed lines."""

from __future__ import annotations

from tabtext.functions.parse import parse_decimal, parse_int
from tabtext.sources import ads, comment_files, staff, vehicles


def _lines(spark, folder, lines):
    rows = [(f"{folder}/f_000.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_comment_lines_records_and_quarantine(spark):
    # Made-up labelled comment lines for the test, malformed ones included.
    lines = _lines(spark, "labelled", [
        "comment_text,row_ref,identity_hate,insult,obscene,lang,severe_toxic,threat,toxic",
        "you clown,1,0,1,0,en,0,0,1\r",
        "",
        "\r",
        "a, comma inside,2,0,0,0,en,0,0,0",
        "bad label,3,0,yes,0,en,0,0,0",
        ",4,0,0,0,,0,0,0",
        "short,5,0",
        "you clown,1,0,1,0,en,0,0,1\r",
    ])
    recs = {r.line_no: r for r in comment_files.comment_line_records(lines).collect()}
    assert sorted(recs) == [2, 7, 9]
    assert recs[2].comment == "you clown" and recs[2].insult == 1 and recs[2].toxic == 1
    assert recs[7].comment == ""
    quarantine = {r.line_no: r.reason for r in comment_files.comment_line_quarantine(lines).collect()}
    assert quarantine == {5: "field_count", 6: "bad_label", 8: "field_count"}


def test_staff_json_lines(spark):
    # Made-up employee lines for the test.
    lines = _lines(spark, "staff", [
        '{ "name": "Ann", "gender": "Female", "deptid": "100", "age": "41", "salary": "4500.5" }',
        '{"name": "Bo", "gender": " male", "deptid": 1300, "age": 40, "salary": null, "nickname": "b"}',
        '{"name": "Cy", "deptid": "200", "age": " 33 ", "salary": 3000}',
        '{"name": "Di", "age": "4.5"',
        "   ",
        "[1, 2]",
        '{"name": "Ed", "age": "x"} trailing',
        '{"name": "Fay", "age": 4.1e1, "salary": 4.5e3}',
        '{"name": "Gus", "age": "41.0", "salary": "4.5e3"}',
        '{"name": "Hal", "salary": true}',
    ])
    recs = {r.line_no: r for r in staff.staff_records(lines).collect()}
    assert sorted(recs) == [1, 2, 3, 8, 9, 10]
    assert (recs[1].age, recs[1].salary, recs[1].gender) == (41, 4500.5, "Female")
    # An unquoted number in exponent form is a number; as text it is not decimal.
    assert (recs[8].age, recs[8].salary) == (None, 4500.0)
    assert (recs[9].age, recs[9].salary) == (None, None)
    assert recs[10].salary is None
    assert (recs[2].deptid, recs[2].age, recs[2].salary) == ("1300", 40, None)
    assert (recs[3].gender, recs[3].age, recs[3].salary) == (None, 33, 3000.0)
    bad = {r.line_no for r in staff.staff_quarantine(lines).collect()}
    assert bad == {4, 6, 7}


def test_mpg_lines(spark):
    # Made-up fuel-economy lines for the test.
    lines = _lines(spark, "mpg", [
        "MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME",
        "23,6,187,118,2911,14,73,quillon merrow",
        "31,4,84,?,1975,18,77,tavro pipit",
        "",
        "22,6,210,96,n/a,16,74,ostler heron",
        "24,6,177,93,2702,17,75,ostler, finch",
        "MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME",
    ])
    recs = {r.line_no: r for r in vehicles.mpg_records(lines, 80.0).collect()}
    assert sorted(recs) == [2, 3]
    assert recs[3].horsepower == 80.0 and recs[2].horsepower == 118.0
    q = {r.line_no: r.reason for r in vehicles.mpg_quarantine(lines).collect()}
    assert q == {5: "bad_number", 6: "field_count"}


def test_specs_and_power(spark):
    # Made-up vehicle specification lines for the test.
    lines = _lines(spark, "specs", [
        "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE",
        "quillon,gas,std,four,sedan,rwd,six,201,4900,22,27,28750",
        "tavro,gas,turbo,?,wagon,fwd,twelve,200,5300,17,23,n/a",
        "ostler,gas,std,two,hatchback,fwd,four,104,5150,26",
    ])
    typed = {r.line_no: r for r in vehicles.car_specs_typed(lines).collect()}
    assert sorted(typed) == [2, 3]
    assert (typed[2].doors, typed[2].cylinders, typed[2].price) == (4, 6, 28750)
    assert (typed[3].doors, typed[3].cylinders, typed[3].price) == (None, 12, None)
    power = [(r.make, r.hp) for r in vehicles.car_power_records(lines).where("hp > 200").collect()]
    assert power == [("quillon", 201)]


def test_ads(spark):
    # Made-up ad responses for the test.
    lines = _lines(spark, "ads", [
        "User ID,Gender,Age,EstimatedSalary,Purchased",
        "70000013,Male,44,61500,0",
        "70000029,female,,NaN,1",
        "1,2",
    ])
    fields = [(r.user_id, r.purchased) for r in ads.ad_response_fields(lines).orderBy("line_no").collect()]
    assert fields == [("User ID", "Purchased"), ("70000013", "0"), ("70000029", "1"), ("1", None)]
    typed = {r.line_no: r for r in ads.ad_responses_typed(lines).collect()}
    assert sorted(typed) == [2, 3]
    assert (typed[3].age, typed[3].estimated_salary, typed[3].purchased) == (None, None, 1)


def test_only_single_json_objects_are_staff_records(spark):
    # Made-up broken lines for the test.
    bad = ["{'name': 'Sq'}", '{"name":"A"} {"name":"B"}', '{"name":"A"},{"name":"B"}', '{"name": NaN}', '{"name":"A"} // }', "[1]"]
    lines = _lines(spark, "staff", [*bad, '{"name":"A"}'])
    assert [r.line_no for r in staff.staff_records(lines).collect()] == [len(bad) + 1]
    assert staff.staff_quarantine(lines).count() == len(bad)


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("30000\r",), ("30000\n",), ("30000",)], "v string")
    assert [r[0] for r in rows.select(parse_int("v")).collect()] == [None, None, 30000]
    assert [r[0] for r in rows.select(parse_decimal("v")).collect()] == [None, None, 30000.0]
