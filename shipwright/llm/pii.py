"""Personal data replaced by surrogates of the same kind and shape.

Found are e-mail addresses, IPv4 addresses, payment cards (with a valid check digit), social security
numbers, phone numbers, and names. A name is told by what stands beside it (a form of address, words such as
"my name is", an e-mail address in angle brackets), and then found wherever else the document has it with a capital.
Each is replaced letter by letter and digit
by digit: a vowel by a vowel of its script, a consonant by a consonant, case and punctuation stay, a name keeps its last
letter and with it its gender. Replacements are drawn from a keyed hash of the entity, so one
entity has one surrogate everywhere, however it is written out, and without the key nobody can trace it.

All distinct entities are compared: of those with the same surrogate, or with one that is somebody's real
data, all but one draw again, until every entity has a surrogate of its own. After a few draws surrogates get longer, so
there are always free ones.

Edge cases: null and empty texts stay as they are; a document without personal data comes back unchanged.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shipwright.llm.tables import null_safe
from shipwright.session import stored

#: Characters that may stand for each other.
ALIKE = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
ALIKE_OF = {c: group for group in ALIKE for c in group}
#: Forms of address before a name, in the languages of the corpus.
ADDRESSES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Mlle", "Señor",
             "Señora", "Sr", "Sra", "Господин", "Госпожа", "Κύριος", "Κυρία"]
#: Words before a name that has no form of address.
CUES = ["name is", "Name is", "named", "Name:", "name:", "signed by", "Signed by", "Signed,", "regards,", "Regards,", "Sincerely,",
        "Name ist", "heiße", "grüßen,", "Grüßen,", "m'appelle", "m’appelle", "nom est", "Cordialement,", "me llamo", "Me llamo",
        "nombre es", "Atentamente,", "зовут", "με λένε", "Με λένε"]
#: Words that count as a name only right after a cue ("Mr. El Masri"): elsewhere a capital doesn't make them one.
NO_NAMES = frozenset("""a all am an and are as at be but by can do for from had has have he her his how i if in is it its my no not of on
    or our she so that the their then there these they this to us was we were what when where who why will with you your
    der die das ein eine und oder ist sind wir ihr sie er es ich nicht mit von zu im am auf
    le la les un une des et ou est nous vous ils elle il je ne pas avec de du dans sur
    el los las una y o es son nosotros ustedes yo no con del en que
    и или в на не он она они мы вы это как что ο η το και οι τα δεν με σε""".split())

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: In this order; what one has found is hidden from the next.
NUMBERS = {
    "ip": re.compile(rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"),
    "card": re.compile(r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)"),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "phone": re.compile(r"(?<!\w)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
                        r"|(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"),
}
NAME = r"(\p{Lu}[\p{L}\p{M}'’-]+(?: \p{Lu}[\p{L}\p{M}'’-]+){0,2})"
NAMES = regex.compile(r"(?<!\w)(?:" + "|".join(ADDRESSES) + r")\.? " + NAME)
CUED = regex.compile(r"(?<!\w)(?:" + "|".join(CUES) + r")\s+" + NAME)
#: Before an e-mail address that is hidden already.
SENDERS = regex.compile(r"(?<![\w'’-])" + NAME + r" <_")
#: What a name may end in without being part of it.
ENDING = re.compile(r"(?:['’]s|['’-])+\Z")
LOCAL = re.compile(r"[\w.%+-]{1,64}\Z", re.A)
DOMAIN = re.compile(r"(?:[a-z0-9-]{1,63}\.){1,8}[a-z]{2,24}", re.I)
#: Draws of an entity before its surrogates grow, and before they grow again.
DRAWS = 4


def valid_card(number: str) -> bool:
    """Whether the check digit fits: every other digit from the right counts double, as the sum of its digits."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def find_names(text: str) -> list[tuple[int, int]]:
    """(start, end) of each word of a name, also where only another mention tells that it is one."""
    names, found = set(), set()
    for pattern, cues in ((NAMES, ADDRESSES), (CUED, CUES), (SENDERS, [" <_"])):
        if any(c in text for c in cues):
            for m in pattern.finditer(text):
                for w in re.finditer(r"[^ ]+", m[1]):
                    name = ENDING.sub("", w[0])
                    names.add(name)
                    found.add((m.start(1) + w.start(), m.start(1) + w.start() + len(name)))
    names = {form for w in names if len(w) > 1 and w.lower() not in NO_NAMES for form in (unicodedata.normalize("NFC", w), unicodedata.normalize("NFD", w))}
    if not names:
        return sorted(found)
    # Any case after the capital: a name may be in capitals at one place only.
    mention = regex.compile(r"(?<![\p{L}\p{M}\p{N}_])(?=\p{Lu})(?i:\L<names>)(?![\p{L}\p{M}\p{N}_])", names=names)
    return sorted(found | {m.span() for m in mention.finditer(text)})


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each piece of personal data, in order."""
    found, at = [], text.find("@")
    while at >= 0:
        local, domain = LOCAL.search(text, max(0, at - 64), at), DOMAIN.match(text, at + 1)
        if local and domain:
            found.append((local.start(), domain.end(), "email"))
        at = text.find("@", domain.end() if domain else at + 1)
    rest = text
    for a, b, _ in found:
        rest = rest[:a] + "_" * (b - a) + rest[b:]
    if re.search(r"\d", text):
        for kind, pattern in NUMBERS.items():
            hits = [m.span() for m in pattern.finditer(rest) if kind != "card" or valid_card(m[0])]
            found += [(a, b, kind) for a, b in hits]
            if hits:
                ends = [0, *(x for span in hits for x in span), len(rest)]
                rest = "".join(rest[a:b] if i % 2 == 0 else "\0" * (b - a) for i, (a, b) in enumerate(zip(ends, ends[1:])))
    found += [(a, b, "name") for a, b in find_names(rest)]
    found.sort()
    return [x for i, x in enumerate(found) if not i or x[0] >= found[i - 1][1]]


def entity(kind: str, mention: str) -> str:
    """What all ways to write an entity have in common."""
    if kind in ("card", "ssn", "phone"):
        return "".join(c for c in mention if c.isdigit())[-10 if kind == "phone" else 0:]
    return mention if kind == "ip" else unicodedata.normalize("NFC", mention).lower()


def surrogate(secret: bytes, kind: str, known: str, attempt: int = 0) -> str:
    """The entity that stands for ``known``; another one for each attempt."""
    longer = attempt // DRAWS
    draws = hashlib.shake_256(hmac.digest(secret, f"{kind}:{attempt}:{known}".encode(), "sha256")).digest(2 * (len(known) + 2 * longer) + 8)
    number = lambda i: int.from_bytes(draws[2 * i:2 * i + 2])
    if kind == "ip":
        return ".".join(str(1 + number(i) % (999 if longer else 254)) for i in range(4))  # above 255: nobody's address
    fixed = len(known) - 1 if kind == "name" else known.rfind(".") if kind == "email" else len(known)
    out = []
    for i, c in enumerate(known):
        base = unicodedata.normalize("NFD", c)[0]
        group = ALIKE_OF.get(base, "")
        if i >= fixed or not c.isalnum():
            out.append(c)
        elif group:
            out.append(group[1 + number(i) % 9] if group[0] == "0" and i == 0 else group[number(i) % len(group)])
        else:  # scripts without vowels of their own: a common character of the same script
            out.append(chr(0x4E00 + number(i) % 5000) if "一" <= c <= "鿿" else chr(0xAC00 + number(i) % 11172) if "가" <= c <= "힣" else "x")
    if kind == "card":
        out[-1] = next(d for d in "0123456789" if valid_card("".join(out[:-1]) + d))
    more = [number(len(known) + i) for i in range(2 * longer)]
    if kind in ("card", "ssn", "phone"):
        return "".join(out) + "".join(str(x % 10) for x in more)
    # Syllables in the script of the entity, before what stays.
    script = next((ALIKE.index(ALIKE_OF[c]) for c in unicodedata.normalize("NFD", known) if ALIKE_OF.get(c, "0")[0] != "0"), 1)
    vowels, consonants = ALIKE[script - (script + 1) % 2:][:2]
    at = known.index("@") if kind == "email" else fixed
    out[at:at] = [group[x % len(group)] for x, group in zip(more, [consonants, vowels] * longer)]
    return "".join(out)


def written_like(mention: str, kind: str, new: str) -> str:
    """The surrogate, written as the mention is."""
    if kind in ("card", "ssn", "phone"):
        places = [i for i, c in enumerate(mention) if c.isdigit()][-len(entity(kind, mention)):]
        out = list(mention)
        for i, c in zip(places, new):
            out[i] = c
        return "".join(out) + new[len(places):]
    if kind == "ip" or mention.islower():
        return new
    return new.upper() if mention.isupper() and len(mention) > 1 else "".join(
        n.upper() if i < len(mention) and mention[i].isupper() else n for i, n in enumerate(new))


def entities(text: Column) -> Column:
    """The distinct entities of each text: array of (kind, known)."""
    item = pa.struct([("kind", pa.string()), ("known", pa.string())])

    @arrow_udf("array<struct<kind:string,known:string>>")
    def listed(texts: pa.Array) -> pa.Array:
        found = ({(k, entity(k, t[a:b])) for a, b, k in find(t)} if t else () for t in texts.to_pylist())
        return pa.array([[{"kind": k, "known": x} for k, x in sorted(f)] for f in found], pa.list_(item))

    return listed(text)


def redrawn(known: DataFrame, secret: bytes) -> DataFrame:
    """(kind, known, attempt) of the entities whose first surrogate was taken."""
    @arrow_udf("string")
    def drawn(kinds: pa.Array, names: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(secret, *x) for x in zip(kinds.to_pylist(), names.to_pylist(), attempts.to_pylist())], pa.string())

    real = known.select("kind", F.col("known").alias("new"), F.lit(True).alias("real"))
    draws = known.withColumn("attempt", F.lit(0))
    while True:
        draws = stored(draws.withColumn("new", drawn("kind", "known", "attempt")), "surrogates")
        owners = draws.groupBy("kind", "new").agg(F.min(F.struct("attempt", "known")).alias("owner"), F.count(F.lit(1)).alias("n"))
        taken = stored(owners.join(real, ["kind", "new"], "left").filter("n > 1 or real"), "taken")
        if taken.isEmpty():
            return draws.filter("attempt > 0").select("kind", "known", "attempt")
        again = F.coalesce(F.col("real") | (F.col("owner.known") != F.col("known")), F.lit(False))
        draws = draws.join(taken, ["kind", "new"], "left").select("kind", "known", (F.col("attempt") + again.cast("int")).alias("attempt"))


def masked(docs: DataFrame, secret: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates in ``text``, and their number as ``n_replaced`` (a column of this name is replaced).

    ``secret`` is the key; keep it to get the same surrogates again.
    """
    secret_bytes = secret.encode()
    found = stored(docs.select(F.col(key).alias(key), F.explode(entities(F.col(text))).alias("e")).select(key, "e.*"), "entities")
    again = redrawn(found.select("kind", "known").distinct(), secret_bytes)

    @arrow_udf("text string, n long")
    def replace(texts: pa.Array, redraws: pa.Array) -> pa.Array:
        out = []
        for t, other in zip(texts.to_pylist(), redraws.to_pylist()):
            attempts = {(x["kind"], x["known"]): x["attempt"] for x in other or ()}
            spans, parts, end = find(t) if t else [], [], 0
            for a, b, kind in spans:
                known = entity(kind, t[a:b])
                parts += [t[end:a], written_like(t[a:b], kind, surrogate(secret_bytes, kind, known, attempts.get((kind, known), 0)))]
                end = b
            out.append((t if not spans else "".join(parts) + t[end:], len(spans)))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.int64())], ["text", "n"])

    # Few documents name an entity that was drawn again; only those bring a list of such entities.
    other = stored(found.join(again, ["kind", "known"]).groupBy(key).agg(
        F.collect_set(F.struct("kind", "known", "attempt")).alias("__redrawn")), "redrawn")
    if other.isEmpty():
        docs = docs.withColumn("__redrawn", F.lit(None).cast("array<struct<kind:string,known:string,attempt:int>>"))
    else:
        docs = null_safe(docs, other, [key])
    docs = docs.withColumn("__masked", replace(text, "__redrawn"))
    return docs.withColumn(text, F.col("__masked.text")).withColumn("n_replaced", F.col("__masked.n")).drop("__masked", "__redrawn")
