from arborline.cli import main

main()
