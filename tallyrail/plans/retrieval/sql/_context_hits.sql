{{context_corpus}},
{{hits}},
context_hits AS (FROM hits JOIN corpus USING (doc_id))
