"""Map output columns to and from the Spanish headers in existing reports and prepared files."""

from collections.abc import Mapping

from lapsewise.schema import CATEGORICAL_FEATURES

# Output column to Spanish header: profile columns first, then the two prediction columns.
SPANISH_HEADERS = {
    "customer_id": "COD_NRO_TARJETA",
    "first_purchase_ts": "FECHA_PRIMERA_COMPRA",
    "last_purchase_ts": "FECHA_ULTIMA_COMPRA",
    "purchase_days": "DIAS_CON_COMPRA",
    "total_units": "TOTAL_UNIDADES",
    "gross_mean": "MNT_BRUTO_PROM",
    "gross_total": "MNT_BRUTO_TOT",
    "net_mean": "MNT_NETO_PROM",
    "net_total": "MNT_NETO_TOT",
    "total_tickets": "TOTAL_TICKETS",
    "distinct_stores": "FARMACIAS_DISTINTAS",
    "top_region": "REGION_MAS_FRECUENTE",
    "age": "EDAD",
    "sex": "SEXO",
    "recency_days": "DIAS_DESDE_ULTIMA",
    "tenure_days": "ANTIGUEDAD_CLIENTE",
    "monthly_frequency": "FRECUENCIA_MENSUAL",
    "avg_ticket": "TICKET_PROMEDIO",
    "top_month": "MES_FRECUENTE",
    "top_weekday": "DOW_FRECUENTE",
    "spend_change": "VAR_GASTO_90",
    "churned": "ABANDONO",
    "churn_probability": "p_abandono",
    "risk": "riesgo",
}

_INDICATOR_PREFIXES = {
    f"{name}_": f"{SPANISH_HEADERS[name]}_" for name in CATEGORICAL_FEATURES
}


def to_spanish(name: str) -> str:
    """Return the Spanish header for a column or one-hot indicator. Unknown names are unchanged."""
    return _translate_name(name, SPANISH_HEADERS, _INDICATOR_PREFIXES)


def from_spanish(header: str) -> str:
    """Return the column name for a Spanish header (the inverse of ``to_spanish``)."""
    return _translate_name(
        header, _invert_mapping(SPANISH_HEADERS), _invert_mapping(_INDICATOR_PREFIXES)
    )


def _translate_name(
    name: str, name_map: Mapping[str, str], prefix_map: Mapping[str, str]
) -> str:
    for prefix, new_prefix in prefix_map.items():
        if name.startswith(prefix):
            return new_prefix + name.removeprefix(prefix)
    return name_map.get(name, name)


def _invert_mapping(mapping: Mapping[str, str]) -> dict[str, str]:
    return {value: key for key, value in mapping.items()}
