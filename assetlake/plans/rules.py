"""Business rules of the charging-station network, stated as data."""

from __future__ import annotations

import datetime as dt

#: Assets in scope: charging stations of the smart-mobility family in Portugal and Spain.
STATION_SCOPE = {
    "Tipo__c": "Posto de carregamento",
    "ProductFamily": "Mobilidade Inteligente",
    "Country__c": ("pt_PT", "es_ES"),
}

#: Record-type label of incidents, and the case Type of work orders.
INCIDENT_RECORD_TYPE = "Evento"
WORK_ORDER_TYPE = "PEDIDO_OPERACAO"

#: Equipment type of a charging post.
CHARGING_POST = "Charging_Post"

#: Only constructions of this country carry their attributes onto a station.
CONSTRUCTION_COUNTRY = "pt_PT"

#: Technical-control source that wins the survivor pick.
PREFERRED_CONTROL_SOURCE = "GA"

#: Incident history kept, in days ending at the as-of date (both ends included).
INCIDENT_HISTORY_DAYS = 3000

#: Work-order statuses after which the technical contact no longer holds it.
CLOSED_STATUSES = ("FECHADO", "RESOLVIDO", "CANCELADO")

#: Incident statuses in which the incident's own owner holds it; any other
#: status (NULL included) hands it to the latest work order's responsible party.
CASE_OWNER_STATUSES = ("POR_INICIAR", "EM_ANALISE", "AGUARDA_FEEDBACK", "FECHADO", "CANCELADO")

#: Label defaults when a lookup finds nothing.
MISSING_LABEL = "NA"

#: Station codes in asset names: Portuguese form, then Spanish form.  \w is Unicode-aware.
STATION_CODE_PATTERNS = (r"(?U)\w{4}-\w{3}-\d{5}", r"(?U)ES\*VLT\w\d{5}(\*\d)?")

#: Macro classes of symptom labels, first match wins:
#: (class, substrings of the lower-cased label, regexes); default 'outro'.
SYMPTOM_RULES = (
    ("cabo preso", ("cabo preso",), ()),
    ("equipamento danificado", ("danificad",), ()),
    ("fora de serviço", ("desligado", "fora de serviço"), (r"(?U)out\D?of\D?order",)),
    ("problema no carregamento", ("não inicia", "carregamento"), ()),
    ("disjuntor não rearma", ("não rearma",), ()),
    ("offline", ("offline", "sem comunica"), ()),
)
SYMPTOM_DEFAULT = "outro"

#: Service region (Lote) of each normalised district name, Portugal then Spain.
DISTRICT_REGIONS = (
    ("viana do castelo", 1), ("braga", 1), ("vila real", 2), ("braganca", 2), ("porto", 2),
    ("aveiro", 3), ("viseu", 3), ("guarda", 3), ("coimbra", 4), ("castelo branco", 4),
    ("leiria", 5), ("santarem", 6), ("portalegre", 6), ("evora", 6), ("lisboa", 7),
    ("setubal", 8), ("beja", 9), ("faro", 9), ("ilha da madeira", 10), ("ilha de porto santo", 10),
    ("ilha de santa maria", 10), ("ilha de sao miguel", 10), ("ilha terceira", 10),
    ("ilha de sao jorge", 10), ("ilha do pico", 10), ("ilha do faial", 10), ("ilha da graciosa", 10),
    ("ilha das flores", 10), ("ilha do corvo", 10),
    ("a coruna", 101), ("coruna", 101), ("acoruna", 101), ("lugo", 101), ("ourense", 102),
    ("pontevedra", 102), ("asturias", 103), ("cantabria", 103), ("leon", 104), ("palencia", 104),
    ("burgos", 104), ("vizcaya", 105), ("guipuzcoa", 105), ("alava", 105), ("araba", 105),
    ("araba alava", 105), ("navarra", 105), ("la rioja", 105), ("huesca", 106), ("lleida", 106),
    ("girona", 107), ("barcelona", 107), ("tarragona", 107), ("zaragoza", 108), ("albacete", 108),
    ("soria", 108), ("segovia", 108), ("salamanca", 109), ("avila", 109), ("valladolid", 109),
    ("madrid", 110), ("guadalajara", 110), ("cuenca", 110), ("teruel", 110), ("zamora", 111),
    ("toledo", 111), ("ciudad real", 111), ("badajoz", 112), ("caceres", 112), ("cordoba", 112),
    ("jaen", 112), ("huelva", 112), ("sevilla", 113), ("granada", 113), ("almeria", 113),
    ("cadiz", 114), ("malaga", 114), ("castellon", 115), ("castello", 115),
    ("castello de la plana", 115), ("valencia", 115), ("alicante", 116), ("murcia", 116),
    ("santa cruz de tenerife", 117), ("tenerife", 117), ("palmas, las", 118), ("las palmas", 118),
    ("las palmas de gran canaria", 118), ("illes balears", 119), ("baleares", 119),
    ("gipuzkoa", 105), ("bizkaia", 105), ("alacant", 116), ("coruna, a", 101),
    ("rioja, la", 105), ("pais basco", 105),
)


def region_map() -> dict[str, int]:
    """The district -> region table with repeated keys folded (a map literal
    rejects duplicate keys)."""
    return dict(DISTRICT_REGIONS)


def incident_period(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Creation-date window of incidents: the history length ending at ``as_of``."""
    return as_of - dt.timedelta(days=INCIDENT_HISTORY_DAYS), as_of


#: Names of the nine tables, with their silver keys and how bronze is loaded.
TABLE_KEYS = {
    "ativos": ["asset_id"],
    "eventos": ["case_id"],
    "pedidos_operacao": ["case_id"],
    "empresa": ["asset_id", "empresa_id"],
    "obra": ["asset_id", "obra_id"],
    "ct_me": ["ct_id"],
    "equipamentos_me": ["eq_id"],
    "tomadas_me": ["componente_eq_id"],
    "sintomas_eventos_pai": ["case_id"],
}
INCREMENTAL_TABLES = ("eventos", "pedidos_operacao", "sintomas_eventos_pai")
SOURCE_SYSTEM = "crm"
