-- Each layout's display names, by their position in the widest layout.
SELECT layout, position, header
FROM unnest(['full', 'location', 'reduced']) layouts(layout),
    unnest([
        'Client ID', 'First Name', 'Last Name', '# Enrolled Family Members', 'Program Name', 'Begin Date',
        'Days Enrolled', 'Move-In Date', 'Assigned Staff', 'Location', 'Staff Job Type', 'Last 90 Day Recert',
        'Days since Last Recert/Update', 'Current Receive ShallowSub', 'Referred From HUDVASH', 'Connection With SOAR',
        'Received Legal Assistance', 'Days With no Service/Contact', 'Housed Not Housed', 'PQI Review', 'Peer Review'
    ]) WITH ORDINALITY headers(header, position)
WHERE (position != 10 OR layout = 'location') AND (position NOT IN (8, 12, 13, 14, 15, 16, 19) OR layout != 'reduced')
