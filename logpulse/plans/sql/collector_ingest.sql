SELECT received_at,
       concat_ws(' ', strftime(received_at, '%Y-%m-%dT%H:%M:%S+00:00'), sender, body) AS value
FROM wire_messages
