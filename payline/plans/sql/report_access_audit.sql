SELECT p.name AS name_profile, r.name AS name_report
FROM grants g
JOIN security_objects p ON p.kind = 'profile' AND p.id_object = g.id_profile AND p.name <> 'Administrator'
JOIN security_objects mr ON mr.kind = 'module_right' AND mr.id_object = g.id_module_right
JOIN security_objects ri ON ri.kind = 'right' AND ri.id_object = mr.id_right AND ri.name = 'read'
JOIN security_objects m ON m.kind = 'module' AND m.id_object = mr.id_module
JOIN security_objects mt ON mt.kind = 'module_type' AND mt.id_object = m.id_module_type AND mt.name = 'report'
JOIN security_objects r ON r.kind = 'report' AND r.id_object = m.id_item
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
