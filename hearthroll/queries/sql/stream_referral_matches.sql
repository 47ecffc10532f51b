SELECT client_id, program_name FROM join_legal WHERE legal_assistance = 'Received'
