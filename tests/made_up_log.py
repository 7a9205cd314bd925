"""A made-up crawl log: small pages in the site's form, written for the tests."""

from datetime import datetime

from aulagraph import schemas


def list_page(title, subjects):
    rows = "".join(f'<tr><td class="ioAssigCodi">{c}</td><td class="ioAssigDesc">{n}</td><td class="ioAssigCredits">{k}</td></tr>' for c, n, k in subjects)
    head = f'<td class="titol_pagina">{title}</td>' if title is not None else ""
    return f"<table><tr>{head}</tr>{rows}</table>"


def profile_page(name, department, email):
    mail = f'<a href="mailto:{email}">{email}</a>' if email is not None else ""
    dept = f'<td class="titoltext3">{department}</td>' if department is not None else ""
    return f'<table><tr><td class="titol_paginaPDI">{name}</td>{dept}<td>{mail}</td></tr></table>'


def schedule_page(blocks):
    """Blocks are (group, timetable rows, room, links to professors)."""
    out = ""
    for group, slots, room, links in blocks:
        rows = "".join(f'<tr><td class="dia">{d}</td><td class="hora">{h}</td></tr>' for d, h in slots)
        cell = f'<td class="faDDGrup">{group}</td>' if group is not None else ""
        anchors = "".join(f'<a href="{link}">x</a>' for link in links)
        out += (f'<div class="faGrup"><table class="faPlanifGrup"><tr>{cell}<td><table class="idh">{rows}</table></td>'
                f'<td class="cPlanif_Local_M1">{room}</td><td class="cPlanif_Prof_M1">{anchors}</td></tr></table></div>')
    return out


def plan_page(competences):
    return '<table class="taulaCompetencies">' + "".join(f"<tr><td><span>{c}</span></td></tr>" for c in competences) + "</table>"


def log(spark, attempts):
    """The attempts, given as dicts, in order of completion."""
    rows = [(a.get("seq", n), datetime(2020, 9, 14), a["kind"], a.get("degree_code"), a["year"], a.get("type"), a.get("subject_code"),
             a.get("semester"), a.get("professor_ref"), a.get("status", 200), a.get("body")) for n, a in enumerate(attempts)]
    return spark.createDataFrame(rows, schemas.relaxed(schemas.RAW_PAGES))
