-- Keyword anomaly flag of each stored briefing text (negation phrases win).
SELECT day, chain, created_at,
       CASE WHEN summary_text IS NULL OR summary_text = '' THEN false
            WHEN contains(lower(summary_text), 'no anomaly') OR contains(lower(summary_text), 'no significant')
              OR contains(lower(summary_text), '未发现显著异常') THEN false
            WHEN contains(lower(summary_text), 'anomal') OR contains(lower(summary_text), 'abnormal')
              OR contains(lower(summary_text), 'irregular') OR contains(lower(summary_text), '异常')
              OR contains(lower(summary_text), '显著') THEN true
            ELSE false END AS has_anomaly
FROM briefing_archive
