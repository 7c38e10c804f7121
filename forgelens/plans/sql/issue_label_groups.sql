-- Whether each issue's first label document makes it a bug or a feature.
SELECT issue,
    coalesce(list_has_any(labels, ['bug', 'defect']), false) AS bug,
    coalesce(list_has_any(labels, ['features', 'enhancement', 'suggestion', 'improvement', 'performance']), false) AS feature
FROM issue_labels
QUALIFY row_number() OVER (PARTITION BY issue ORDER BY label_doc_id) = 1
