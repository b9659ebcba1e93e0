corpus AS (
    SELECT doc_id, doc_type, title,
           if(doc_type = 'glossary',
              concat('TERM: ', title, E'\n\nDEFINITION: ', body,
                     E'\n\nRELATED TABLES: ', array_to_string(related_tables, ', ')),
              coalesce(body, '')) AS text
    FROM context_docs)
