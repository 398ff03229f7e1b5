"""A direct, record-at-a-time reading of the citation rules with the standard XML parser.

It is deliberately simple and slow: tests run it on small tables and compare the Spark jobs
with it row for row."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

LIMITS = {"title": 1000, "journal": 400, "publisher": 100, "article_length": 100, "name": 100, "keyword": 100}
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def _text(el):
    return None if el is None else (el.text or "")


def _month(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,2}", text) and 1 <= int(text) <= 12:
        return int(text)
    low = text.lower()
    for i, m in enumerate(MONTHS, start=1):
        if low in (m, m[:3]):
            return i
    return None


def parse(file_name, record_no, xml):
    rec = {"file_name": file_name, "record_no": record_no}
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        m = re.search(r"<PMID(?:\s[^>]*)?>([^<]*)</PMID>", xml)
        rec.update(reason="malformed", pmid=m.group(1) if m else None, malformed=True)
        return rec
    mc = root.find("MedlineCitation")
    rec["malformed"] = False
    pmid = _text(mc.find("PMID")) if mc is not None else None
    rec["pmid"] = pmid
    key = pmid.strip() if pmid is not None else None
    pid = int(key) if key and re.fullmatch(r"[0-9]+", key) and int(key) < 2**31 else None
    rec["pubmed_id"] = pid
    art = mc.find("Article") if mc is not None else None
    get = (lambda path: mc.find(path)) if mc is not None else (lambda path: None)
    t = art.find("ArticleTitle") if art is not None else None
    rec["title"] = "".join(t.itertext()) if t is not None else ""
    rec["journal"] = _text(get("Article/Journal/Title")) or ""
    year = _text(get("Article/Journal/JournalIssue/PubDate/Year"))
    rec["year"] = int(year) if year is not None and re.fullmatch(r"[0-9]+", year) else None
    medline_date = get("Article/Journal/JournalIssue/PubDate/MedlineDate")
    month_text = _text(get("Article/Journal/JournalIssue/PubDate/Month"))
    rec["month"] = _month(month_text) if rec["year"] is not None and medline_date is None else None
    rec["publisher"] = _text(get("MedlineJournalInfo/MedlineTA")) or ""
    rec["article_length"] = _text(get("Article/Pagination/MedlinePgn")) or ""
    rec["country"] = _text(get("MedlineJournalInfo/Country"))
    alist = get("Article/AuthorList")
    rec["complete"] = alist is not None and alist.get("CompleteYN") == "Y"
    authors = alist.findall("Author") if alist is not None else []
    rec["parts"] = [(_text(a.find("LastName")), _text(a.find("ForeName")), _text(a.find("Initials"))) for a in authors]
    all_names = [((p[0] or "") + " " + (p[1] or "")).strip() for p in rec["parts"]]
    rec["names"] = [n for n in all_names if n]
    mesh = mc.findall("MeshHeadingList/MeshHeading") if mc is not None else []
    rec["mesh"] = [(_text(h.find("DescriptorName")), [q.text or "" for q in h.findall("QualifierName")]) for h in mesh]
    lists = mc.findall("KeywordList") if mc is not None else []
    if lists:
        kws = [k.text or "" for kl in lists for k in kl.findall("Keyword")]
    else:
        kws = [d for d, _ in rec["mesh"] if d is not None]
    rec["keywords"] = [k for k in kws if k]
    too_long = (
        len(rec["title"]) > LIMITS["title"] or len(rec["journal"]) > LIMITS["journal"]
        or len(rec["publisher"]) > LIMITS["publisher"] or len(rec["article_length"]) > LIMITS["article_length"]
        or any(len(n) > LIMITS["name"] for n in all_names) or any(len(k) > LIMITS["keyword"] for k in rec["keywords"])
    )
    rec["reason"] = "bad_key" if pid is None else "too_long" if too_long else None
    return rec


def load(pdf):
    """All parsed records, and the latest accepted record per PMID."""
    recs = [parse(r.file_name, r.record_no, r.xml) for r in pdf.itertuples()]
    latest = {}
    for r in recs:
        if r["reason"] is None:
            cur = latest.get(r["pubmed_id"])
            if cur is None or (r["file_name"], r["record_no"]) > (cur["file_name"], cur["record_no"]):
                latest[r["pubmed_id"]] = r
    return recs, latest


def mesh_terms(r):
    out = []
    for d, qs in r["mesh"]:
        if d is not None:
            out.append(d)
        out.extend(qs)
    return out
