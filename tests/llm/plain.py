"""The corpus jobs' results by plain Python over lists of rows, for comparison."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import xxhash


def near_duplicates(docs):
    """{doc_id: (fingerprint, component)} by comparing every pair."""
    prints = {}
    for d, text in docs:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {d: (f"{prints[d]:016x}", top(d)) for d in ids}


def contamination(docs, items, size=13):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for name, text in items:
        found = words(text)
        n = min(size, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[i : i + n])].add(name)
    lengths = {len(w) for w in windows}
    out = {}
    for d, text in docs:
        found, hit, names = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if (w := tuple(found[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[w]
        listed = ",".join(sorted(str(n) for n in names if n is not None)).encode()
        known = [n for n in names if n is not None]
        out[d] = (len(found), len(hit), len(known), sha256(listed).hexdigest(), bool(hit) and 20 * len(hit) >= len(found))
    return out


def shared_lines(docs, least=40, many=5):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for d, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(d)
    out = {}
    for d, text in docs:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(holders.get(key(x), ())) < many or d == max(holders[key(x)])]
        out[d] = (len(all_lines), len(all_lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    return out


def quality(text, least=8):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, longest repeat)"""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - least + 1):
        places[tuple(words[i : i + least])].append(i)
    covered, longest = set(), 0
    for starts in places.values():
        if len(starts) > 1:
            for i in starts:
                covered |= set(range(i, i + least))
            for a in starts[:20]:
                for b in starts[:20]:
                    n = 0
                    while a != b and max(a, b) + n < len(words) and words[a + n] == words[b + n]:
                        n += 1
                    longest = max(longest, n)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), longest


def repeats(docs, length):
    """{doc_id: (n_bytes, n_removed, n_spans, kept)}"""
    counts = Counter()
    for _, text in docs:
        data = (text or "").encode()
        counts.update(data[i : i + length] for i in range(len(data) - length + 1))
    out = {}
    for d, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out[d] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def crc(data):
    return zlib.crc32(data)


def ranked(docs, items, limit):
    """[(item, rank, doc_id, score)] by scoring every document for every item."""

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(d, Counter(terms(text))) for d, text in docs]
    filled = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 75 + 25 * sum(c.values()) * filled // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores += [(-score, d)] if score else []
        out += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:limit], 1)]
    return out


def periodic_runs(words, shortest=12):
    """[(start, length, period)] by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = "".join("01"[words[i] == words[i + q]] for i in range(len(words) - q))
        for m in re.finditer("1+", same):
            if len(m[0]) + q >= max(shortest, 2 * q):
                found.setdefault((m.start(), len(m[0]) + q), q)
    return sorted((s, n, q) for (s, n), q in found.items())
