import re

from newsloom.llm import surrogates as sg

# All personal data below is made up for the test.
TEXTS = [
    "Write to Ana.Lopez7@mail.example.com or ANA.LOPEZ7@MAIL.EXAMPLE.COM, phone +1 (017) 555-7713.",
    "Phone +1 017 555 7713 again; server 97.51.17.173, card 4111 1111 1111 1111!!",
    "card=4111111111111111 and token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\"### Version 2.0. of 2024",
    "Mrs Smith met Mr. John Smith and госпожа Иванова.",
]


def test_stand_ins_keep_kind_format_and_identity(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(10, None, 0), (11, "", 0), (12, "no data here", 0), (None, TEXTS[1], 0), (0, TEXTS[0], 0),
                                                      (13, "word " * 100_000 + "a.b@example.org", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, KIND int")
    out = sg.replace_entities(df, b"k")
    assert out.columns == [*df.columns, "n_replaced"]
    rows = out.collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 10 and [got[i].n_replaced for i in range(4)] == [3, 3, 2, 4]
    assert (got[10].text, got[11].text, got[12].text, got[None].text) == (None, "", "no data here", got[1].text)
    a, b, phone = re.fullmatch(r"Write to (\S+\.\S+\d@\S+\.com) or (\S+), phone (\+1 \(\d{3}\) \d{3}-\d{4})\.", got[0].text).groups()
    assert a.upper() == b and "lopez" not in a.lower()
    again, card = re.fullmatch(r"Phone (\+1 \d{3} \d{3} \d{4}) again; server (?!97\.51)[\d.]+, card ([\d ]{19})!!", got[1].text).groups()
    assert re.sub(r"\D", "", again) == re.sub(r"\D", "", phone) != "10175557713"
    assert f"card={card.replace(' ', '')} and" in got[2].text and sg._luhn(card.replace(" ", ""))
    assert "04dbebab" not in got[2].text and got[2].text.endswith("Version 2.0. of 2024")
    assert re.fullmatch(r"Mrs (?!Smith)([A-Z][a-z]+) met Mr\. (?!John)[A-Z][a-z]+ \1 and госпожа [А-Я][а-я]+нова\.", got[3].text)
    assert got[13].n_replaced == 1 and sg.replace_entities(df.limit(0), b"k").collect() == []


def test_colliding_stand_ins_are_drawn_again(spark):
    # Ten one-digit numbers use up their format, so some stand-ins must grow.
    df = spark.createDataFrame([("card", str(i), None) for i in range(10)], "kind string, value string, gender string")
    got = {r.surrogate for r in sg.assign(df, b"k").collect()}
    assert len(got) == 10 and not got & {str(i) for i in range(10)}


def replaced(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sg.replace_entities(df, b"k").orderBy("doc_id").collect()]


def test_a_person_stays_one_person(spark):
    # Made-up people.
    one, two, three, clean = replaced(
        spark, "Smith left. Mr John Smith spoke; Mr Smith's dog. SMITH, John and Dr Jane Roe, blacksmith Smithson. Roe smiled.",
        "Dr John Smith-Jones met Prof. J. Smith, then Ms Jane O'Neil.", "Господин: господин Иванов и госпожа Иванова. Иванова, Иванов.",
        "Smith and Jane are not announced here, 2024.")
    m = re.fullmatch(r"(\w+) left\. Mr (\w+) \1 spoke; Mr \1's dog\. (\w+), \2 and Dr (\w+) (\w+), blacksmith Smithson\. \5 smiled\.", one)
    surname, john, upper, jane, roe = m.groups()
    assert upper == surname.upper() and len({surname, john, jane, roe, "Smith", "John", "Jane", "Roe"}) == 8
    # Other documents use the same stand-ins; Jane's gender is known from a title elsewhere.
    assert re.fullmatch(rf"Dr {john} \w+ met Prof\. J\. {surname}, then Ms {jane} \w+\.", two) and "Neil" not in two
    assert john.split("-")[0] in sg._GIVEN["latin", "m"] and jane.split("-")[0] in sg._GIVEN["latin", "f"]
    assert re.fullmatch(r"Господин: господин (\w+нов) и госпожа \1а\. \1а, \1\.", three) and "Иванов" not in three
    assert clean == "Smith and Jane are not announced here, 2024."


def test_numbers_and_addresses_keep_their_format(spark):
    # Made-up or published example numbers.
    text = ("SSN 123-45-6789; DE89 3704 0044 0532 0130 00 EUR, GB82WEST12345698765432; BE68 5390 0754 7034 BANK; fe80::1, FE80:0:0::1: "
            "2001:db8:0:0:0:0:0:9 key='04DBEBAB91AB85687D33EEAAF9AC699E'; +8613912345678; (212) 555-0100 = +1 212 555 0100; "
            "at 12:30:45 std::a1 AB12 CDEF")
    got, = replaced(spark, text)
    m = re.fullmatch(r"SSN (\d{3}-\d\d-\d{4}); (DE\d\d(?: \d{4}){4} \d\d) EUR, (GB\d\d[A-Z]{4}\d{14}); (BE\d\d(?: \d{4}){3}) BANK; "
                     r"(2001:db8:[0-9a-f:]+), (2001:DB8:[0-9A-F:]+): (2001:db8:[0-9a-f:]+) key='([0-9A-F]{32})'; \+86(\d{11}); "
                     r"\((\d{3})\) (\d{3})-(\d{4}) = \+1 \10 \11 \12; at 12:30:45 std::a1 AB12 CDEF", got)
    assert m and all(sg._remainder(m[i].replace(" ", "")) == 1 for i in (2, 3, 4))
    assert m[5].upper() == m[6] and m[5] != m[7] and not any(g in text for g in m.groups()) and m[9][:2] != "13"
