SELECT received_at,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%g+00:00') || ' ' || coalesce(sender, '') ||
       coalesce(array_to_string(list_transform(list_sort(list_filter(attrs, lambda a: a.value IS NOT NULL)),
           lambda a: ' ' || a.name || '=' || CASE WHEN contains(a.value, ' ') THEN '"' || a.value || '"' ELSE a.value END),
           ''), '') AS value
FROM wire_messages
