"""Small randomly generated tables of boundary values, inconsistently formatted strings and nulls.

All names, addresses and documents are synthetic test data, and the malformed JSON and YAML is
intentional.
"""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

# Timestamps on both sides of every job cutoff, and in the DST gaps and overlaps of some time zones.
TIMES = [
    "2018-11-04 00:30:00",
    "2023-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00.000001",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-04-01 00:00:00",
    "2025-05-15 23:59:59.999999",
    "2025-05-16 00:00:00",
    "2025-06-01 00:00:00",
    "2025-06-15 00:00:00",
    "2025-06-15 23:59:59.999999",
    "2025-06-16 00:00:00",
    "2025-06-30 12:00:00",
]
DAYS = [
    None,
    None,
    *"2024-06-14 2024-06-15 2025-03-16 2025-03-17 2025-04-15 2025-04-16 2025-05-15".split(),
]
DAYS += "2025-05-16 2025-05-31 2025-06-01 2025-06-14 2025-06-15 2026-02-28".split()
AMOUNTS = [None, "0.00", "-12.50", "0.01", "100.00", "333.33", "9999999999.99"]
FLAGS = [True, True, False, None]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\U0001f600",
    "\uffee",
    "\\N",
    "NULL",
    'say "\\t"\t\r\n',
    "{a,b}",
]
KEY_TEXTS = [
    "",
    " 3",
    "4\n",
    "-5",
    "+6",
    "007",
    "07",
    "x8",
    "\u0663",
    "9" * 20,
    "0" * 30 + "9",
    "1.0",
    "9223372036854775807",
]
TITLE_LISTS = [
    None,
    [],
    [None],
    [""],
    ["CFO", "CFO"],
    ["cfo"],
    ["Diretor Financeiro", None, "CFO"],
    TEXTS,
]
JSON_OBJECTS = [
    None,
    "",
    "{",
    "null",
    '{"a":1,"b":[1,2]}',
    '{ "b":[1,2], "a":1.0 }',
    '{"a":1e0,"b":[2,1]}',
    '{"a":true,"b":[1,2]}',
]
NOTES = [
    None,
    "",
    "[]",
    "[ ]",
    "[1,[2,3],null]",
    '{"text":[1]}',
    '"[1]"',
    "[1",
    "[1] x",
    "['a']",
    "null",
]
COMPANIES = [
    "Ação S.A.",
    "AÇÃO s.a.",
    " acme ",
    "Acme Ltda",
    "%",
    "a_a",
    "Z",
    "zé",
    "Companhia Muito Comprida de Seguros e Resseguros",
]
NAMES = [
    None,
    "",
    "--",
    "a",
    "A!",
    "brand",
    "brands",
    "João da Silva",
    "SILVA, Joa\u0303o da",
    "Joao da Silvas",
    "João Silvas",
    "\U0001d400\U0001d401",
]
ROLES = [
    "agent_lead",
    "agent_worker",
    "agent_reader",
    "service_user",
    "team_lead",
    "reader",
    "Reader",
]
TABLE_NAMES = (
    "executives deals tickets campaigns jobs Jobs logs ca_sales ac_ jobs_bak_20250101 jobs_backup_202501011"
).split()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every marketplace table, satisfying only the constraints each table guarantees."""
    rng = random.Random(seed)

    def generate_rows(
        base_rows: Iterable[dict], **column_values: Sequence
    ) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in column_values.items()} | row
            for row in base_rows
        ]

    def make_id_rows(count: int, uuid_column: str | None = None) -> list[dict]:
        return [
            {"id": n} | ({uuid_column: f"k{n}"} if uuid_column else {})
            for n in range(1, count + 1)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        return rows

    timestamps = {"created_at": TIMES, "updated_at": TIMES}
    nullable_timestamps = {name: [None, *TIMES] for name in timestamps}
    uuids = [None, "", "K1", "gone", *["k1"] * 6, *(f"k{n}" for n in range(2, 12))]
    vectors = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(30)]
    vectors += [
        None,
        [],
        [1.0],
        [0.0] * 32,
        *(
            [invalid_value] + [1.0] * 31
            for invalid_value in (None, float("nan"), float("inf"))
        ),
    ]
    profile_values = {
        "enrichment_status": [None, "done", "Done", "\U0001f600" * 20, "x" * 21],
        "is_deleted": [False, False, False, True, None],
        "quality_score": [None, "0.00", "100.00", "100.01", "-0.01"],
        "all_job_titles": TITLE_LISTS,
        "enrichment_meta": JSON_OBJECTS,
    }
    html = [
        *TEXTS[:3],
        "\\N",
        "<p>Reestruturação\tde DÍVIDA</p>\r\n<b>gestão</b>equipes &amp; dívida \\",
        "dívidas, reestruturação < auditoria",
        "<a\ntitle='dívida'>reestruturac\u0327a\u0303o</a> equipes\u00a0gestão2",
        "auditoria_dívida reestruturação>",
    ]
    visit_times = [
        datetime(2025, 3, 9) + timedelta(minutes=30 * step, microseconds=step % 3)
        for step in range(12)
    ]
    visit_times += [
        datetime(2024, 9, 15) + timedelta(days=rng.randrange(280)) for _ in range(60)
    ] + TIMES
    diffs = [
        None,
        "status:\n- a\n- b\n",
        "---\nstatus:\n- pending\n- active\nemail:\n- a@x.example\n- b@x.example\n",
        "---\nstatus:\n-\n-  active \n",
        "---\nstatus:\n- active\n-\n",
        "---\nstatus:\n- \n- \n",
        "---\nstatus:\n- 'active'\n- Active\nstatus:\n- x\n- y\n",
        "---\nstatus:\n  - a\n  - b\n",
        "---\nstatus:\nbroken\nstatus:\n- active\n- inactive",
        "---\r\nstatus:\r\n- a\r\n- b\r\n",
        "---\nenrichment_status:\n- a\n- active\n",
    ]
    catalog_objects = [
        {
            "db_id": db_id,
            "area": area,
            "object_kind": kind,
            "object_name": name,
            "column_name": column,
        }
        for db_id in (1, 2, 3)
        for area, kind, names, columns in [
            *(
                (area, "table", TABLE_NAMES, [None, "id", "Id", "name", "document"])
                for area in ("source", "target", "main")
            ),
            *(
                (area, "marker", ["9", "10", "\uffee", "\U0001f600"], [None])
                for area in ("source", "target")
            ),
            *(
                ("manifest", kind, [*TABLE_NAMES, "absent"], [None, "id"])
                for kind in ("load", "exclude")
            ),
            ("target", "view", TABLE_NAMES, [None]),
            ("main", "role", ROLES, [None, "id"]),
        ]
        for name in names
        for column in columns
        if rng.random() < 0.4
    ]
    privileges = [
        "SELECT",
        "SELECT",
        "UPDATE",
        "DELETE",
        "INHERIT",
        "INHERIT",
        "INHERIT",
        "NOINHERIT",
        "select",
        None,
    ]
    acls = [
        None,
        [],
        [None],
        *(
            generate_rows([{}] * 5, grantee=[None, *ROLES], privilege=privileges)
            for _ in range(30)
        ),
    ]
    lock_lists = [
        None,
        [],
        [None],
        *(
            generate_rows(
                [{}] * 3, lock_type=TEXTS, relation=TEXTS, mode=TEXTS, granted=FLAGS
            )
            for _ in range(5)
        ),
    ]
    sessions = [
        {"db_id": db_id, "captured_at": captured_at, "pid": pid}
        for db_id in (1, 2)
        for captured_at in TIMES[5:8]
        for pid in range(20)
    ]

    return {
        "executives": generate_rows(
            make_id_rows(70),
            name=NAMES + [f"Pessoa {n} Exemplo {n * n}" for n in range(100, 130)],
            email=["someone@mail.example"],
            document=[None, "", " ", *[None] * 20, *map(str, range(20))],
            status=[
                None,
                "active",
                "active",
                "ativo",
                "ACTIVE",
                "Ativo",
                "active ",
                "pending",
            ],
            chair=[None, "CFO", "CFO", "cfo", "CEO", ""],
            job_title=[None, "Diretor Financeiro", "<diretor> FINANCEIRO", "Gestão"],
            industries_experience=[
                None,
                "",
                " , ,",
                "Agrofintech",
                "SERVIÇOS FINANCEIROS , fintech,\tx",
                "Serviços, Financeiros",
            ],
            main_companies=[
                None,
                "",
                ",",
                "aba",
                "100%, a_a",
                *(", ".join(rng.sample(COMPANIES, 2)) for _ in range(12)),
            ],
            resume_experience=html,
            important_cases=html,
            embedding=vectors,
            **profile_values,
            **timestamps,
        ),
        "profile_sources": generate_rows(
            (
                {"id": key, "source_table": source}
                for key in [*KEY_TEXTS, *map(str, range(5, 80))]
                for source in ("active", "all", "Active")
                if rng.random() < 0.7
            ),
            vectorization_status=TEXTS[:4],
            attractiveness_score=[None, 1.5],
            resume_combined=TEXTS[:4],
            **profile_values,
            **nullable_timestamps,
        ),
        "deals": generate_rows(
            ({"id": n, "crm_id": 100 - n} for n in range(1, 90)),
            title=[
                None,
                "",
                "Leadership",
                "NEGÓCIO novo",
                "negocio",
                "nego\u0301cio",
                "Vaga",
            ],
            status=[None, "open", "won", "won", "lost", "lost", "Won"],
            amount=AMOUNTS,
            org_name=[None, "", "  ", "a, a", *COMPANIES],
            org_document=[None, "", "1", "1"],
            person_name=TEXTS[:5],
            person_email=[
                None,
                "",
                " ",
                "A@Gmail.example ",
                "a@gmail.example",
                "x@oi.com",
                "x@oi.com.example",
                "no at sign",
            ],
            person_phone=[
                None,
                "",
                "5532101234",
                "(55) 3210-1234",
                "+55 11 90000-0000",
                " 551190000000",
                "\u0661" * 10,
            ],
            person_role=TEXTS,
            source_name=[None, "", "landing_page", "landing_page", "Landing_Page"],
            activities_count=[None, -1, 0, 2],
            notes=NOTES,
            raw_payload=TEXTS[1:],
            deleted_at=[None, None, TIMES[0]],
            **timestamps,
        ),
        "deal_versions": generate_rows(
            make_id_rows(120),
            deal_id=[*range(50), *[20] * 25],
            version=[None, -1, 1, 1, 2],
            is_active=FLAGS,
            exec_id=[None, "1", "999", *KEY_TEXTS],
            person_role=TEXTS,
            notes=NOTES,
            files=NOTES,
            origin=JSON_OBJECTS,
            utm_source=TEXTS[:4],
            **nullable_timestamps,
        ),
        "page_views": with_duplicates(
            generate_rows(
                make_id_rows(400),
                exec_id=[None, 1, 1, 1, 2, 3, 999],
                company_id=[None, None, 1, 2, 999],
                path=[
                    None,
                    "/",
                    "/Executives/1",
                    "/executives/",
                    *(
                        f"/executives/{suffix}"
                        for suffix in [*KEY_TEXTS, "7/x", "7?a", "2", "999"]
                    ),
                ],
                user_agent=[None, "", "TABLET mobile", "xMobilex", "Desktop"],
                cookie_id=TEXTS,
                event_at=[None, *visit_times[:14]],
                created_at=visit_times,
            )
        ),
        "audit_log": generate_rows(
            make_id_rows(150),
            item_type=["Executive", "Executive", "Executive", "executive"],
            item_id=[1, 1, 1, 2, 3, 4, 999],
            event=["create", "update", "Update"],
            whodunnit=TEXTS,
            object_changes=diffs,
            created_at=[None, *TIMES],
        ),
        "parties": generate_rows(
            make_id_rows(40, "party_uuid"),
            kind=[None, "company", "company", "company", "person"],
            name=TEXTS,
            document=TEXTS,
            status=[None, "active", "active", "active", "Active"],
            parent_id=[None, None, 999, *range(1, 41)],
            **timestamps,
        ),
        "service_contracts": generate_rows(
            make_id_rows(60, "contract_uuid"),
            status=[None, "ATIVO", "ativo", "Ativo", "ATIVO ", "cancelado", " INATIVO"],
            periodicity=TEXTS,
            start_date=DAYS,
            end_date=DAYS,
            total_value=AMOUNTS,
            recurring_value=AMOUNTS,
            customer_uuid=uuids,
            customer_name=TEXTS,
            raw_payload=JSON_OBJECTS[:4]
            + [
                f'{{"data_proxima_emissao": "{issue_date}", "data_proximo_vencimento": {due_date}, '
                '"x": {"data_ultima_emissao": "2025-01-01"}}'
                for issue_date in (
                    "2025-06-14",
                    "2025-06-15",
                    "2025-09-15",
                    "2025-09-16",
                    "2025-7-1",
                    "2025-07-01T00:00:00",
                )
                for due_date in ('"2025-02-29"', '"2024-02-29"', "20250701", '""')
            ],
            **timestamps,
        ),
        "invoices": generate_rows(
            [
                *make_id_rows(120, "invoice_uuid"),
                {"id": -(2**63), "invoice_uuid": "low"},
                {"id": 2**63 - 2, "invoice_uuid": ""},
            ],
            status=[
                None,
                "",
                "EMITIDA",
                "EMITIDA",
                "CANCELADA",
                "cancelada",
                "NEGATED",
            ],
            issue_date=DAYS,
            accrual_date=DAYS,
            amount=AMOUNTS,
            customer_uuid=uuids,
            contract_uuid=uuids,
            **timestamps,
        ),
        "ledger_entries": generate_rows(
            make_id_rows(300, "entry_uuid"),
            kind=["RECEBER", "RECEBER", "PAGAR", "PAGAR", "pagar"],
            status=[None, "ACQUITTED", "OVERDUE"],
            party_uuid=uuids,
            category_uuid=[None, "c1", "c1", "c2"],
            category_name=[
                None,
                "DESCENTRALIZADO",
                "Centralização",
                "fora\ndo sistema",
                "sistema fora",
                "extraconta",
                "Juros",
            ],
            amount=AMOUNTS,
            accrual_date=[*DAYS, *(f"2022-{month:02}-01" for month in range(1, 13))],
            due_date=DAYS,
            description=TEXTS,
            raw_payload=[
                *JSON_OBJECTS[1:4],
                '{"pago": 10.12345678, "nao_pago": "0.000000005"}',
                '{"pago": "-12.50", "nao_pago": 0}',
                '{"pago": 1e2, "nao_pago": "1e2"}',
                '{"pago": " 1", "nao_pago": true}',
                '{"parcela": {"pago": 1}, "nao_pago": [1]}',
                '{"pago": 5} trailing',
                "{'pago': 5}",
            ],
            **timestamps,
        ),
        "db_catalog": generate_rows(
            [
                *catalog_objects,
                {
                    "db_id": 4,
                    "area": "other",
                    "object_kind": "table",
                    "object_name": "lonely",
                },
            ],
            is_key=[True, False, False, None],
            references_table=[*[None] * 4, *TABLE_NAMES],
            counter_value=[None, -1, 0, 5],
            max_key=[None, 5, 6],
            acl=acls,
        ),
        "db_sessions": with_duplicates(
            generate_rows(
                sessions,
                role_name=[None, "", "app", "\uffee", "\U0001f600"],
                application=TEXTS[:3],
                backend_type=[
                    None,
                    "client backend",
                    "client backend",
                    "client backend",
                    "walwriter",
                ],
                state=[
                    None,
                    "active",
                    "Active",
                    "idle",
                    "idle in transaction",
                    "idle in transaction (aborted)",
                ],
                backend_start=[None, *TIMES],
                query_start=[None, None, *TIMES],
                query_text=[
                    None,
                    "",
                    " SELECT\t\n1 ",
                    " SELECT 1 ",
                    "\U0001f600 " * 200,
                    "\U0001f600 " * 201,
                    "a\u00a0b",
                ],
                exec_ms=[None, "0.000", "0.005", "-0.050", "1.250", "999999999.999"],
                row_count=[None, 0, 7],
                locks=lock_lists,
                blockers=[None, [], [None, 1], [99], *([pid, 0] for pid in range(20))],
            )
        ),
        "job_openings": generate_rows(
            ({"opening_id": key} for key in range(40)),
            title=[None, "", " cfo", "Diretor Financeiro"],
            chair=[None, "", "CFO", "ceo "],
            industry=[None, " ", "FINTECH", "Servic\u0327os Financeiros"],
            embedding=vectors,
            hired_exec_id=[None, 1, 999],
            created_at=TIMES,
        ),
    }
