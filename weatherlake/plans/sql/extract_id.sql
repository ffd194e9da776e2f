-- Bare object id of every stored document.
SELECT _id, id FROM parsed_docs
