SELECT DISTINCT ingest_id,
    [e.value FOR e IN searches.key_value IF e.key = 'findit.actionbar'][1] AS findit_actionbar,
    [e.value FOR e IN searches.key_value IF e.key = 'findit.suggestion'][1] AS findit_suggestion,
    [e.value FOR e IN searches.key_value IF e.key = 'seekr.actionbar'][1] AS seekr_actionbar
FROM core_pings
