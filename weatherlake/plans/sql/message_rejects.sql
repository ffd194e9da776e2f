-- Rejected log positions once each, with the reason and the text.
SELECT partition, "offset", reason, text AS value FROM msg_positions WHERE reason <> 'accepted'
