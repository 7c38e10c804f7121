SELECT coalesce(repository_owner, owner) AS repository_owner, coalesce(repository_url, url) AS repository_url,
    coalesce(repository_name, name) AS repository_name, issue, unnest(labels) AS label
FROM issue_labels
