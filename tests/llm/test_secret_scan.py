import base64
import json
import random
import time

from tidewater.llm.secret_scan import find_secrets, mask, mask_secrets, scan

# All credentials here are made up for the test.


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def url64(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


PKCS1 = der(0x30, der(2, b"\0"), *[der(2, bytes([7] * n)) for n in (128, 3, 128, 64, 64, 64, 64, 64)])
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(1, 33)))), der(0x05))


def sized(*parts):
    return b"".join(len(x).to_bytes(4, "big") + x for x in parts)


OPENSSH = b"openssh-key-v1\0" + sized(b"none", b"none", b"") + b"\0\0\0\1" + sized(b"k" * 51, b"p" * 136)
TOKEN = f'{url64(json.dumps({"alg": "HS256"}).encode())}.{url64(json.dumps({"sub": "1"}).encode())}.{url64(b"s" * 32)}'


def kinds(text):
    return [k for k, _, _ in find_secrets(text)]


def test_patterns():
    text = 'é API_key = "abc.def-ghi=" token:short PassWord:"0123456789abcdef01" AKIA12345678901234 AKIA123'
    assert [(k, text[a:b]) for k, a, b in find_secrets(text)] == [
        ("assign", 'API_key = "abc.def-ghi='), ("assign", 'PassWord:"0123456789abcdef01'),
        ("hex", "0123456789abcdef01"), ("access", "AKIA12345678901234")]
    assert find_secrets(None) == find_secrets("") == find_secrets("toKen=abcdefghijklmn") == []


def test_structure_decides():
    for data in (PKCS1, PKCS8, OPENSSH):
        assert "key" in kinds("x " + base64.b64encode(data).decode() + " y")
        assert "key" in kinds(data.hex()) and "hex" in kinds(data.hex())
        assert "key" in kinds("-----BEGIN PRIVATE KEY-----\n" + base64.encodebytes(data).decode() + "-----END PRIVATE KEY-----")
    broken = PKCS1[:9] + b"\xff" + PKCS1[10:-5]
    assert "key" not in kinds(base64.b64encode(broken).decode())
    assert kinds(f"see {TOKEN}.") == ["token"]
    assert kinds(TOKEN[:-4]) == [] and kinds("A" * 30 + "." + "B" * 30 + "." + "C" * 43) == []


def test_keys_in_configuration_files():
    for data in (PKCS1, PKCS8, OPENSSH):
        lines = [base64.b64encode(data).decode()[i:i + 64] for i in range(0, 4 * len(data), 64)]
        lines = [x for x in lines if x]
        pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
        for gap in ("\n", "\r\n", "\n    ", " \n\t", r"\n", r"\r\n", r"\\n"):
            text = "key: |" + gap + pem.replace("\n", gap) + "next: 1"
            assert mask(text) == text.replace(gap.join(lines), "[secret]")
            text = "some_name_of_many_letters" + gap + gap.join(lines) + gap + "word" + gap + "word" + gap + "word, more"
            if not lines[-1].endswith("="):
                assert mask(text) == text.replace(gap.join(lines), "[secret]")
        whole = base64.b64encode(pem.encode()).decode()
        assert mask(f"data:\n  tls.key: {whole}\n  tls.crt: x") == "data:\n  tls.key: [secret]\n  tls.crt: x"
        wrapped = "\n    ".join(whole[i:i + 76] for i in range(0, len(whole), 76))
        assert mask(f"tls.key: |\n    {wrapped}\nb: x") == "tls.key: |\n    [secret]\nb: x"
    public = base64.b64encode(b"-----BEGIN CERTIFICATE-----\n" + base64.encodebytes(bytes(300)) + b"-----END CERTIFICATE-----\n")
    assert kinds(public.decode()) == []


def test_masking_keeps_all_else(spark, documents):
    docs = documents([None, "", f"a {TOKEN} b secret=0123456789abcdef! c", "plain é text"]).selectExpr("*", "1 as masked")
    rows = mask_secrets(docs).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == set(docs.columns)
    assert [r.text for r in rows] == [None, "", "a [secret] b [secret]! c", "plain é text"]
    assert mask("plain") == "plain" and mask_secrets(docs.limit(0)).count() == 0
    assert [len(r.secrets) for r in scan(docs).orderBy("doc_id").collect()] == [0, 0, 3, 0]


def test_time_follows_length():
    """Long runs and long lists of public keys are read about once."""
    public = base64.b64encode(der(0x30, der(2, bytes([5] * 257)), der(2, b"\1\0\1"))).decode()
    texts = ["ACGT" * 250_000, "word_" * 200_000 + "." + TOKEN, "\n".join([public] * 10_000),
             "\n".join([base64.b64encode(OPENSSH[:60]).decode()] * 5_000), "a." * 300_000, "." * 500_000]
    start = time.perf_counter()
    assert [kinds(t) for t in texts] == [[], ["token"], [], [], [], []]
    assert time.perf_counter() - start < 30


def plain_base(text):
    """The base patterns by trying every start, one character at a time."""
    import string
    value, found = set(string.ascii_letters + string.digits + "+/_.=-"), []

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    at = 0
    while at < len(text):
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(word)].lower() != word:
                continue
            b = at + len(word)
            b += text[b:b + 1] in ("'", '"')
            b = run(b, " ")
            if text[b:b + 1] not in (":", "="):
                continue
            b = run(b + 1, " ")
            b += text[b:b + 1] in ("'", '"')
            end = run(b, value)
            if end > b:
                if end - b >= 12:
                    found.append(("assign", at, end))
                at = end - 1
                break
        at += 1
    for kind, first, allowed, least in (("access", "AKIA", set(string.ascii_uppercase + string.digits), 18),
                                        ("hex", "", set("0123456789abcdef"), 16)):
        at = 0
        while at < len(text):
            end = run(at + len(first), allowed) if text.startswith(first, at) else at
            if end - at >= least:
                found.append((kind, at, end))
            at = max(end, at + 1)
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_random_texts_match_the_plain_patterns():
    draw = random.Random(3)
    parts = ["password", "ToKen", "api_key", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCDEF0123456789",
             "0123456789abcdef", "dead", "x", "é", "\n", "-", ".", "abcdefghijkl"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")] == plain_base(text), text
