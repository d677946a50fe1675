-- uses: expand_watch_list, select_metrics, tag_metrics, metric_documents
-- Documents per daily index (UTC date) and section.
SELECT 'jmx-' || strftime(sample_ts, '%Y.%m.%d') AS index, section AS doc_type, count(*) AS n_docs
FROM metric_documents GROUP BY ALL
